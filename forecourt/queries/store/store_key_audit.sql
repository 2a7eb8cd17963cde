WITH station_rows AS (
    SELECT unnest(['stored', 'appended']) AS table_state, code FROM stored_stations
    UNION ALL SELECT 'appended', code FROM relay_stations
),
price_rows AS (
    SELECT unnest(['stored', 'appended']) AS table_state, price_id, stationcode, fueltype, lastupdated
    FROM stored_prices
    UNION ALL SELECT 'appended', NULL, stationcode, fueltype, lastupdated FROM relay_prices
),
keys AS (
    SELECT table_state, 'station_code' AS check_name, count(*) AS n, n > 1 AS fails
    FROM station_rows GROUP BY table_state, code
    UNION ALL
    SELECT table_state, 'price_id', count(*), count(*) > 1
    FROM price_rows WHERE price_id IS NOT NULL GROUP BY table_state, price_id
    UNION ALL
    SELECT table_state, 'price_key', count(*), count(*) > 1
    FROM price_rows GROUP BY table_state, stationcode, fueltype, lastupdated
    UNION ALL
    SELECT table_state, 'price_station', count(*),
        NOT EXISTS (FROM station_rows s WHERE s.table_state = p.table_state AND code = stationcode)
    FROM price_rows p GROUP BY table_state, stationcode
    UNION ALL
    SELECT table_state, unnest(['station_code', 'price_id', 'price_key', 'price_station']), 0, false
    FROM (VALUES ('stored'), ('appended')) states(table_state)
)
SELECT
    table_state, check_name, sum(n)::BIGINT AS checked_rows,
    sum(IF(fails, n, 0))::BIGINT AS violating_rows, count(*) FILTER (fails) AS violating_keys
FROM keys
GROUP BY ALL
