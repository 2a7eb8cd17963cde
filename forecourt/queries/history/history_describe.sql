-- The added row of nulls lists the columns even of an empty table.
WITH numbers AS (
    SELECT
        'prices' AS table_name, unnest(['observation', 'price']) AS column_name, unnest([observation, price]) AS value
    FROM (FROM finite_prices UNION ALL BY NAME SELECT NULL AS price)
    UNION ALL
    SELECT
        'wide',
        unnest(['observation_no', 'service_station_no', 'price', 'latitude', 'longitude', 'price_date', 'price_time']),
        unnest([
            observation_no, service_station_no, price, latitude, longitude,
            price_date - DATE '1970-01-01', price_hour * 60 + price_minute
        ])
    FROM (FROM located UNION ALL BY NAME SELECT NULL AS price)
)
SELECT
    table_name, column_name,
    count(value) AS value_count, avg(value) AS mean_value, stddev_samp(shifted) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
-- A one-pass deviation of ten-digit ids loses digits unless they are first moved near zero.
FROM (SELECT *, value - min(value) OVER (PARTITION BY table_name, column_name) AS shifted FROM numbers)
GROUP BY ALL
