SELECT
    company, fuel_code, count(*) AS price_count, avg(price) AS avg_price, avg(market_price) AS avg_market_price,
    100 * avg_price / nullif(avg_market_price, 0) AS price_index
FROM (
    SELECT *, avg(price) OVER (PARTITION BY fuel_code, price_date) AS market_price
    FROM located
    WHERE price IS NOT NULL AND fuel_code IS NOT NULL AND price_date IS NOT NULL
)
WHERE company IS NOT NULL
GROUP BY company, fuel_code
