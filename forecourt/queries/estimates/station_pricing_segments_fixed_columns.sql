SELECT
    stationcode, count(*) AS price_count, avg(price_index) AS price_level,
    IF(stddev_pop(price_index) < 0.0001, 0, stddev_pop(price_index)) AS price_spread
FROM (
    SELECT stationcode, 100 * price / avg(price) OVER (PARTITION BY fueltype, lastupdated::DATE) AS price_index
    FROM store_prices
    WHERE price > 0
)
GROUP BY stationcode
