WITH grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS grid_price
    FROM (
        SELECT
            count(price) AS n, min(price) AS low, max(price) AS high, stddev_samp(price) * pow(n, -0.2) AS h,
            unnest(range(200))::INT AS point_no
        FROM finite_prices
    )
    WHERE low < high
),
curve AS (
    SELECT
        *,
        (SELECT sum(exp(-pow((grid_price - price) / h, 2) / 2)) FROM finite_prices) / (n * h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT
    point_no, grid_price, IF(height < 1e-200, 0, height) AS density,
    density * n * (high - low) / 30 AS scaled_density
FROM curve
