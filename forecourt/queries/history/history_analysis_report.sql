WITH means AS (
    SELECT 'fuel' AS report, fuel_code AS label, avg(price) AS avg_price FROM finite_prices GROUP BY ALL
    UNION ALL SELECT 'component', main_component, avg(price) FROM wide GROUP BY ALL
    UNION ALL SELECT 'company', company, avg(price) FROM wide GROUP BY ALL
    UNION ALL SELECT 'cheapest_suburb', suburb, avg(price) FROM wide GROUP BY ALL
)
SELECT
    report, label, '' AS fuel_code, avg_price,
    row_number() OVER (PARTITION BY report ORDER BY round(avg_price, 6) NULLS LAST, label) AS rank_no
FROM means
WHERE label IS NOT NULL
QUALIFY report <> 'cheapest_suburb' OR rank_no <= 15
UNION ALL
SELECT 'day', price_date::VARCHAR, fuel_code, avg(price), NULL
FROM wide WHERE price_date IS NOT NULL AND fuel_code IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hour_on_day', price_hour::VARCHAR, fuel_code, avg(price), NULL
FROM wide WHERE price_date = DATE '2023-02-23' AND price_hour IS NOT NULL AND fuel_code IS NOT NULL GROUP BY ALL
