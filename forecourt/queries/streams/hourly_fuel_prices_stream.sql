SELECT
    fueltype, date_trunc('hour', lastupdated) AS hour_start,
    count(*) AS price_count, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT stationcode, fueltype, lastupdated, price FROM feed_prices)
GROUP BY ALL
