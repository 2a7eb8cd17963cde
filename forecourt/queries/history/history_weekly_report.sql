SELECT
    fuel_code, price_date + ((8 - isodow(price_date)) % 7)::INT AS week_end,
    count(*) AS price_count, avg(price) AS avg_price
FROM dated
WHERE price IS NOT NULL
GROUP BY ALL
