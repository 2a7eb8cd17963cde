SELECT
    fueltype,
    row_number() OVER (PARTITION BY fueltype ORDER BY price, code)::INT AS rank_no,
    code, price, lastupdated, brand, name,
    avg(price) OVER (PARTITION BY fueltype) AS avg_current_price
FROM current_prices
QUALIFY rank_no <= 15
