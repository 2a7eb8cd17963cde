SELECT
    fuel_name, count(*) AS price_count, q1, q2, q3,
    least(min(price) FILTER (side IS NULL), q1) AS low_whisker,
    greatest(max(price) FILTER (side IS NULL), q3) AS high_whisker,
    count(*) FILTER (side = 'low') AS low_outliers,
    count(*) FILTER (side = 'high') AS high_outliers
FROM fenced
GROUP BY fuel_name, q1, q2, q3
