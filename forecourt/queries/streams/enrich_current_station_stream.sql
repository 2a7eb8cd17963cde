SELECT p.seq, fueltype, price, lastupdated, code, brand, name, address, latitude, longitude, s.seq AS station_seq
FROM feed_prices p
ASOF JOIN (
    SELECT *, coalesce(seq, -9223372036854775807) AS since
    FROM (FROM store_stations UNION ALL BY NAME FROM feed_stations)
) s ON stationcode = code AND p.seq > since
