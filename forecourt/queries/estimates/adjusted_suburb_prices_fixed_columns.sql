SELECT suburb, count(*) AS price_count, avg(price) AS avg_price
FROM located
WHERE price IS NOT NULL AND suburb IS NOT NULL AND fuel_code IS NOT NULL AND price_date IS NOT NULL
GROUP BY suburb
