WITH flags AS (
    SELECT category, (main_component IS NOT DISTINCT FROM category)::INT AS flag,
        unnest(['price', 'latitude', 'longitude']) AS column_name, unnest([price, latitude, longitude]) AS value
    FROM (SELECT *, unnest((SELECT list(DISTINCT main_component) FROM wide)) AS category FROM wide)
    WHERE category IS NOT NULL
)
SELECT
    category AS main_component, column_name,
    count(value) AS pair_rows,
    count(value) FILTER (flag = 1) AS flagged_rows,
    IF(isfinite(corr(flag, value)), corr(flag, value), NULL) AS correlation
FROM flags
GROUP BY ALL
