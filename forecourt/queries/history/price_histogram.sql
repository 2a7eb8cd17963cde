WITH span AS (
    SELECT
        min(price) - IF(min(price) = max(price), 0.5, 0) AS low,
        max(price) + IF(min(price) = max(price), 0.5, 0) AS high
    FROM finite_prices
    HAVING count(price) > 0
),
bins AS (
    SELECT
        bin_count, bin_no,
        low + (bin_no - 1) * ((high - low) / bin_count) AS bin_start,
        IF(bin_no = bin_count, high, low + bin_no * ((high - low) / bin_count)) AS bin_end
    FROM (
        SELECT *, unnest(generate_series(1, bin_count))::INT AS bin_no
        FROM (SELECT *, unnest([30, 15]) AS bin_count FROM span)
    )
)
SELECT
    *,
    (
        SELECT count(*) FROM finite_prices WHERE price >= bin_start AND (price < bin_end OR bin_no = bin_count)
    ) AS price_count
FROM bins
