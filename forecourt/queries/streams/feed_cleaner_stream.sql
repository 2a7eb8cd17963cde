WITH fresh AS (
    FROM marked_prices WHERE lastupdated >= greatest(latest_before, (FROM store_mark))
)
SELECT seq, 'clean/combined' AS topic, code, fueltype, price, lastupdated, brand, latitude, longitude
FROM fresh JOIN store_stations ON stationcode = code
UNION ALL
SELECT seq, 'clean/price', stationcode, fueltype, price, lastupdated, NULL, NULL, NULL FROM fresh
UNION ALL
SELECT seq, 'clean/station', code, NULL, NULL, NULL, brand, latitude, longitude FROM feed_stations
