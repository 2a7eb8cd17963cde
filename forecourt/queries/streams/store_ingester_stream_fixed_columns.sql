WITH changes AS (
    SELECT stationcode, fueltype, lastupdated, arg_max(price, seq) AS price
    FROM relay_prices p
    WHERE stationcode IN (SELECT code FROM stored_stations)
        OR seq > (SELECT min(s.seq) FROM relay_stations s WHERE code = stationcode)
    GROUP BY ALL
),
brands AS (
    SELECT code, first(brand ORDER BY seq DESC NULLS LAST) AS brand
    FROM (FROM store_stations UNION ALL BY NAME FROM relay_stations)
    GROUP BY code
),
merged AS (
    SELECT stationcode, fueltype, lastupdated, coalesce(c.price, s.price) AS price, price_id
    FROM store_prices s FULL JOIN changes c USING (stationcode, fueltype, lastupdated)
)
SELECT stationcode, fueltype, lastupdated, price, brand, price_id AS stored_price_id
FROM merged LEFT JOIN brands ON stationcode = code
