WITH spans AS (
    SELECT
        *,
        least(
            lead(lastupdated) OVER (PARTITION BY stationcode, fueltype ORDER BY lastupdated),
            lastupdated + INTERVAL 30 DAY,
            TIMESTAMP '2023-11-08 16:00:00'
        ) AS lapses
    FROM store_prices
    WHERE price IS NOT NULL
),
pieces AS (
    SELECT *, epoch(least(lapses, day + INTERVAL 1 DAY) - greatest(lastupdated, day)) / 3600 AS hours
    FROM (SELECT *, unnest(generate_series(lastupdated::DATE, lapses::DATE, INTERVAL 1 DAY)) AS day FROM spans)
)
SELECT
    fueltype, day::DATE AS price_day, count(DISTINCT stationcode) AS stations,
    sum(hours) AS hours_in_force, sum(price * hours) / sum(hours) AS weighted_price
FROM pieces
WHERE hours > 0
GROUP BY ALL
