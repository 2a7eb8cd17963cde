SELECT
    span,
    avg(price) AS avg_price,
    count(DISTINCT code) AS stations_reporting,
    min(price) AS cheapest_price,
    first(code ORDER BY price, code) FILTER (price IS NOT NULL) AS cheapest_code,
    first(fueltype ORDER BY price, code, fueltype) FILTER (price IS NOT NULL) AS cheapest_fueltype,
    first(lastupdated ORDER BY price, code, fueltype, lastupdated DESC) FILTER (price IS NOT NULL) AS cheapest_time,
    '$' || round(avg_price::DECIMAL(38, 6), 2) || '/L' AS avg_caption,
    '$' || round(cheapest_price::DECIMAL(38, 6), 2) || '/L - ' || cheapest_fueltype AS cheapest_caption
FROM (VALUES ('period'), ('today')) spans(span)
LEFT JOIN period_rows ON span = 'period' OR lastupdated::DATE = DATE '2023-11-08'
GROUP BY span
