SELECT fueltype, price_month, count(*) AS price_count, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, unnest([strftime(lastupdated, '%Y-%m'), 'all']) AS price_month FROM store_prices)
WHERE price IS NOT NULL
GROUP BY ALL
