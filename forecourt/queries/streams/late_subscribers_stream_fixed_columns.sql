WITH fresh AS (
    FROM marked_prices WHERE lastupdated >= greatest(latest_before, (FROM store_mark))
)
SELECT 'store' AS subscriber, 'clean/station' AS topic, seq FROM feed_stations
UNION ALL
SELECT 'store', 'clean/price', seq FROM fresh
UNION ALL
SELECT 'dashboard', 'clean/combined', seq FROM fresh WHERE stationcode IN (SELECT code FROM store_stations)
