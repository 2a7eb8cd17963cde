SELECT
    attribute, category, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share_pct,
    row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, category) AS rank_no
FROM (
    SELECT 'main_component' AS attribute, main_component AS category FROM fuels
    UNION ALL SELECT 'brand', brand FROM stations
    UNION ALL SELECT 'hq_country', hq_country FROM companies
    UNION ALL SELECT 'fuel_code', fuel_code FROM prices
)
WHERE category IS NOT NULL
GROUP BY attribute, category
