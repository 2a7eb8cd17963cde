WITH exported AS (
    SELECT
        *,
        row_number() OVER (ORDER BY code) AS service_station_no,
        regexp_replace(regexp_extract(address, ',([^,]*)$', 1), ' [0-9]{4}$', '') AS place
    FROM store_stations
)
SELECT
    dense_rank() OVER (ORDER BY code, lastupdated) AS observation_no,
    service_station_no,
    code,
    strftime(lastupdated, '%Y-%m-%d') AS price_date,
    strftime(lastupdated, '%H:%M') AS price_time,
    nullif(regexp_replace(fueltype, '[\r\n]', ' ', 'g'), '') AS fuel_code,
    price,
    nullif(regexp_replace(brand, '[\r\n]', ' ', 'g'), '') AS brand,
    nullif(regexp_replace(regexp_replace(place, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '[\r\n]', ' ', 'g'), '') AS suburb,
    latitude,
    longitude
FROM store_prices JOIN exported ON stationcode = code
