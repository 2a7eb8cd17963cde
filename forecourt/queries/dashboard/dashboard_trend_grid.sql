WITH means AS (
    SELECT lastupdated::DATE AS price_day, fueltype, avg(price) AS avg_price
    FROM period_rows
    WHERE price IS NOT NULL AND fueltype IN ('DL', 'E10', 'H70', 'LPG', 'SY5', 'U91')
    GROUP BY ALL
)
SELECT price_day, fueltype, avg_price
FROM (SELECT DISTINCT price_day, unnest((SELECT list(DISTINCT fueltype) FROM means)) AS fueltype FROM means)
LEFT JOIN means USING (price_day, fueltype)
