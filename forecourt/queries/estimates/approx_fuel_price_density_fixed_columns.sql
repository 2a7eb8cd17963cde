SELECT fuel_code, point_no, low + point_no * (high - low) / 199 AS grid_price, bandwidth
FROM (
    SELECT
        fuel_code, min(price) AS low, max(price) AS high, stddev_samp(price) * pow(count(price), -0.2) AS bandwidth,
        unnest(range(200))::INT AS point_no
    FROM finite_prices
    WHERE fuel_code IS NOT NULL AND price IS NOT NULL
    GROUP BY fuel_code
)
WHERE low < high
