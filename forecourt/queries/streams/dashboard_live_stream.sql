WITH counted AS (
    FROM (FROM period_rows UNION ALL BY NAME FROM relay_combined)
    WHERE lastupdated > TIMESTAMP '2023-10-12 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY code, fueltype, lastupdated ORDER BY seq IS NULL, seq DESC) = 1
)
SELECT
    span,
    count(code) AS price_rows,
    count(DISTINCT code) AS stations_reporting,
    avg(price) AS avg_price,
    min(price) AS cheapest_price,
    first(code ORDER BY price, code) FILTER (price IS NOT NULL) AS cheapest_code,
    first(fueltype ORDER BY price, code, fueltype) FILTER (price IS NOT NULL) AS cheapest_fueltype
FROM (VALUES ('period'), ('today')) spans(span)
LEFT JOIN counted ON span = 'period' OR lastupdated::DATE = DATE '2023-11-11'
GROUP BY span
