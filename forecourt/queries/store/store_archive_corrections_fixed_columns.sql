WITH merged AS (
    SELECT
        stationcode,
        fueltype,
        lastupdated,
        coalesce(b.price, s.price) AS price,
        lastupdated <= TIMESTAMP '2023-10-12 00:00:00'
            AND lastupdated < max(lastupdated) OVER (PARTITION BY stationcode, fueltype) AS archived,
        price_id AS stored_price_id
    FROM store_prices s FULL JOIN price_batch b USING (stationcode, fueltype, lastupdated)
)
SELECT
    *,
    avg(price) OVER (PARTITION BY fueltype, lastupdated::DATE) AS fuel_day_avg,
    IF(archived, avg(price) OVER (PARTITION BY stationcode, fueltype, lastupdated::DATE, archived), NULL)
        AS archive_day_avg
FROM merged
