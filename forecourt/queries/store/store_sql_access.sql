WITH changes AS (
    SELECT stationcode, fueltype, lastupdated, arg_max(price, seq) AS price
    FROM relay_prices p
    WHERE stationcode IN (SELECT code FROM stored_stations)
        OR seq > (SELECT min(s.seq) FROM relay_stations s WHERE code = stationcode)
    GROUP BY ALL
),
station AS (
    SELECT 'loaded' AS store_state, * FROM store_stations
    UNION ALL BY NAME
    SELECT 'ingested' AS store_state, * EXCLUDE (seq)
    FROM (FROM store_stations UNION ALL BY NAME FROM relay_stations)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq DESC NULLS LAST) = 1
),
price_table AS (
    SELECT 'loaded' AS store_state, stationcode AS code, price, lastupdated FROM store_prices
    UNION ALL
    SELECT 'ingested', stationcode, coalesce(c.price, s.price), lastupdated
    FROM store_prices s FULL JOIN changes c USING (stationcode, fueltype, lastupdated)
)
SELECT
    station.*,
    count(lastupdated) AS price_rows,
    max(lastupdated) AS latest_update,
    count(*) FILTER (lastupdated > TIMESTAMP '2023-10-12 00:00:00') AS recent_rows,
    avg(price) FILTER (lastupdated > TIMESTAMP '2023-10-12 00:00:00') AS recent_avg_price
FROM station LEFT JOIN price_table USING (store_state, code)
GROUP BY ALL
