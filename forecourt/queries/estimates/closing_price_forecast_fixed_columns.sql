SELECT *, lag(closing_price) OVER (PARTITION BY stationcode, fueltype ORDER BY price_day) AS previous_price
FROM (
    SELECT stationcode, fueltype, lastupdated::DATE AS price_day, arg_max(price, lastupdated) AS closing_price
    FROM store_prices
    WHERE price IS NOT NULL
    GROUP BY ALL
)
QUALIFY price_day >= DATE '2023-10-25' AND previous_price IS NOT NULL
