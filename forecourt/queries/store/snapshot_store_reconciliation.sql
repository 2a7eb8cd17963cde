WITH seen AS (
    SELECT stationcode, fueltype, arg_max(price, seq) AS seen_price, arg_max(lastupdated, seq) AS seen_time
    FROM sightings GROUP BY ALL
),
held AS (
    SELECT stationcode, fueltype, arg_max_null(price, lastupdated) AS stored_price, max(lastupdated) AS stored_time
    FROM store_prices GROUP BY ALL
)
SELECT
    stationcode, fueltype,
    CASE
        WHEN stationcode NOT IN (SELECT code FROM stored_stations) THEN 'unknown_station'
        WHEN stored_time IS NULL THEN 'not_stored'
        WHEN stored_time < seen_time THEN 'store_behind'
        WHEN stored_time > seen_time THEN 'store_ahead'
        WHEN stored_price IS DISTINCT FROM seen_price THEN 'price_differs'
        ELSE 'in_step'
    END AS verdict,
    seen_price, seen_time, stored_price, stored_time
FROM seen LEFT JOIN held USING (stationcode, fueltype)
