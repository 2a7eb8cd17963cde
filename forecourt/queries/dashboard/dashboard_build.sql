SELECT
    panel, price_day, fueltype, count(*) AS price_rows, avg(price) AS avg_price,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY panel, price_day) AS share_pct
FROM (
    SELECT 'daily' AS panel, lastupdated::DATE AS price_day, * FROM period_rows
    UNION ALL SELECT 'today', lastupdated::DATE, * FROM period_rows WHERE lastupdated::DATE = DATE '2023-11-08'
    UNION ALL SELECT 'fuel', DATE '2023-11-08', * FROM period_rows
)
GROUP BY panel, price_day, fueltype
