SELECT
    stationcode, count(*) AS messages, count(DISTINCT fueltype) AS fuel_count,
    min(seq) AS first_seq, max(lastupdated) AS latest_update,
    (SELECT min(s.seq) FROM feed_stations s WHERE code = stationcode) AS announced_seq
FROM feed_prices
WHERE stationcode NOT IN (SELECT code FROM stored_stations)
GROUP BY stationcode
