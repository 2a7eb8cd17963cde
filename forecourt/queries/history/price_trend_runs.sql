WITH steps AS (
    SELECT
        *,
        lag(price_date) OVER by_date AS from_date,
        lag(mean) OVER by_date AS from_mean,
        CASE sign(mean - from_mean) WHEN 1 THEN 'rise' WHEN -1 THEN 'fall' WHEN 0 THEN 'flat' END AS direction
    FROM (
        SELECT fuel_code, price_date, round(avg(price)::DECIMAL(38, 10), 6)::DOUBLE AS mean
        FROM dated WHERE price IS NOT NULL GROUP BY ALL
    )
    WINDOW by_date AS (PARTITION BY fuel_code ORDER BY price_date)
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY fuel_code ORDER BY price_date)
        - row_number() OVER (PARTITION BY fuel_code, direction ORDER BY price_date) AS run
    FROM steps
    WHERE direction IS NOT NULL
)
SELECT
    fuel_code, min(from_date) AS start_date, max(price_date) AS end_date, direction, count(*)::INT AS step_count,
    arg_min(from_mean, price_date) AS start_price, arg_max(mean, price_date) AS end_price
FROM runs
GROUP BY fuel_code, direction, run
