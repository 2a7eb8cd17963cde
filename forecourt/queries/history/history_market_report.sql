WITH labelled AS (
    SELECT 'country' AS report, hq_country AS label, price FROM wide
    UNION ALL SELECT 'company', company, price FROM wide
    UNION ALL SELECT 'suburb', suburb, price FROM wide
    UNION ALL SELECT 'hour', price_hour::VARCHAR, price FROM wide
)
SELECT
    report, label,
    count(price) AS price_count, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    CASE WHEN report IN ('country', 'company') THEN
        row_number() OVER (PARTITION BY report ORDER BY round(avg(price), 6) NULLS LAST, label)
    END AS rank_no
FROM labelled
WHERE label IS NOT NULL
GROUP BY report, label
