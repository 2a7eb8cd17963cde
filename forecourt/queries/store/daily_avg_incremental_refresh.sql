SELECT
    lastupdated::DATE AS price_day, fueltype, count(*) AS price_rows,
    avg(coalesce(b.price, s.price)) AS avg_price, min(coalesce(b.price, s.price)) AS min_price,
    count(changes) > 0 AS touched
FROM store_prices s FULL JOIN price_batch b USING (stationcode, fueltype, lastupdated)
GROUP BY ALL
