-- The added row of nulls lists the pairs even of an empty table.
WITH numbers AS (
    SELECT
        ['observation_no', 'service_station_no', 'price', 'latitude', 'longitude'] AS names,
        -- A one-pass correlation of ten-digit ids loses digits unless they are first moved near zero.
        [observation_no - min(observation_no) OVER (), service_station_no, price, latitude, longitude] AS numbers
    FROM (FROM located UNION ALL BY NAME SELECT NULL AS price)
),
pairs AS (
    SELECT column_a, a, unnest(names) AS column_b, unnest(numbers) AS b
    FROM (SELECT *, unnest(names) AS column_a, unnest(numbers) AS a FROM numbers)
)
SELECT column_a, column_b, count(a + b) AS pair_rows, IF(isfinite(corr(a, b)), corr(a, b), NULL) AS correlation
FROM pairs
GROUP BY ALL
