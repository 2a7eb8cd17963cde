-- Views that the statements beside the queries share. They are written for clarity, not for scale.
-- DuckDB's JSON reader is laxer than the library's about NaN, trailing commas and repeated keys.
WITH
finite_prices AS (
    SELECT * REPLACE (IF(isfinite(price), price, NULL) AS price) FROM prices
),
finite_stations AS (
    SELECT * REPLACE (
        IF(isfinite(latitude), latitude, NULL) AS latitude, IF(isfinite(longitude), longitude, NULL) AS longitude
    )
    FROM stations
),
parsed_observations AS (
    SELECT
        observation_no,
        service_station_no,
        IF(regexp_full_match(price_date, '\d{4}-\d\d-\d\d'), try_cast(price_date AS DATE), NULL) AS price_date,
        IF(timed, try_cast(split_part(price_time, ':', 1) AS INT), NULL) AS price_hour,
        IF(timed, try_cast(split_part(price_time, ':', 2) AS INT), NULL) AS price_minute
    FROM (SELECT *, regexp_full_match(price_time, '([01]?\d|2[0-3]):[0-5]?\d') AS timed FROM observations)
),
observed AS (
    SELECT * EXCLUDE (observation) FROM parsed_observations JOIN finite_prices ON observation_no = observation
),
dated AS (
    SELECT * FROM observed WHERE fuel_code IS NOT NULL AND price_date IS NOT NULL
),
located AS (
    SELECT o.*, p.fuel_code, p.price, s.brand AS company, s.suburb, s.latitude, s.longitude
    FROM parsed_observations o
    LEFT JOIN finite_prices p ON o.observation_no = p.observation
    LEFT JOIN finite_stations s ON o.service_station_no = s.service_station_no
),
wide AS (
    SELECT
        l.* EXCLUDE (company, suburb, latitude, longitude),
        f.name AS fuel_name,
        f.main_component,
        l.company,
        l.suburb,
        l.latitude,
        l.longitude,
        IF(c.company IS NOT NULL, coalesce(c.hq_country, 'Independent'), NULL) AS hq_country,
        c.source AS company_source
    FROM located l
    LEFT JOIN fuels f ON l.fuel_code = f.fuel
    LEFT JOIN companies c ON l.company = c.company
),
fenced AS (
    SELECT
        *,
        q1 - 1.5 * (q3 - q1) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence,
        CASE WHEN price < low_fence - 1e-9 THEN 'low' WHEN price > high_fence + 1e-9 THEN 'high' END AS side
    FROM (
        SELECT
            observed.*,
            name AS fuel_name,
            quantile_cont(price, 0.25) OVER (PARTITION BY name) AS q1,
            quantile_cont(price, 0.5) OVER (PARTITION BY name) AS q2,
            quantile_cont(price, 0.75) OVER (PARTITION BY name) AS q3
        FROM observed JOIN fuels ON fuel_code = fuel
        WHERE price IS NOT NULL AND name IS NOT NULL
    )
),

-- The store.
store_stations AS (
    SELECT * REPLACE (
        IF(isfinite(latitude), latitude, NULL) AS latitude, IF(isfinite(longitude), longitude, NULL) AS longitude
    )
    FROM stored_stations
),
store_prices AS (
    SELECT * REPLACE (IF(isfinite(price), price, NULL) AS price) FROM stored_prices
),
store_mark AS (
    SELECT coalesce(max(lastupdated), TIMESTAMP '2023-01-01 12:00:00') AS mark FROM stored_prices
),
period_rows AS (
    SELECT fueltype, price, lastupdated, s.*
    FROM store_prices JOIN store_stations s ON stationcode = code
    WHERE lastupdated > TIMESTAMP '2023-10-09 00:00:00'
),
current_prices AS (
    SELECT * FROM period_rows WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, fueltype ORDER BY lastupdated DESC) = 1
),
placed_stations AS (
    SELECT * FROM store_stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
-- All pairs within five kilometres, which is less than 0.05 degrees of latitude, and some beyond.
station_distances AS (
    SELECT
        a.code,
        b.code AS other,
        2 * 6371 * asin(sqrt(least(
            1,
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) AS km
    FROM placed_stations a JOIN placed_stations b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
),

-- Snapshots.
bodies AS (
    SELECT snapshot_id, fetched_at, IF(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL)::JSON AS body
    FROM snapshots
),
snapshot_elements AS (
    SELECT
        * EXCLUDE (doc),
        doc::VARCHAR AS payload,
        IF(
            regexp_full_match(doc ->> 'lastupdated', '\d\d?/\d\d?/\d{4} +\d\d?:\d\d?:\d\d?'),
            try_strptime(doc ->> 'lastupdated', '%d/%m/%Y %H:%M:%S'),
            NULL
        ) AS element_time
    FROM (
        SELECT * EXCLUDE (docs), (generate_subscripts(docs, 1) - 1)::INT AS element_no, unnest(docs) AS doc
        FROM (
            SELECT snapshot_id, fetched_at, json_type(body, '$.stations') = 'ARRAY' AS has_stations, member,
                IF(member = 'stations', json_extract(body, '$.stations[*]'), json_extract(body, '$.prices[*]')) AS docs
            FROM (SELECT *, unnest(['stations', 'prices']) AS member FROM bodies)
        )
    )
    WHERE json_type(doc) = 'OBJECT'
),
gathered_messages AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, snapshot_id, message_no) AS seq
    FROM (
        SELECT
            *,
            IF(member = 'stations', 'raw/station', 'raw/price') AS topic,
            row_number() OVER (
                PARTITION BY snapshot_id ORDER BY member DESC, IF(member = 'prices', element_time, NULL), element_no
            )::INT AS message_no
        FROM snapshot_elements
        WHERE has_stations AND (member = 'stations' OR element_time >= fetched_at - INTERVAL 30 DAY)
    )
),
listed_prices AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, snapshot_id, element_no) AS seq
    FROM snapshot_elements WHERE member = 'prices'
),

-- Records, from whichever `source` a statement picks.
records AS NOT MATERIALIZED (
    SELECT *, IF(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL)::JSON AS doc
    FROM (
        SELECT 'feed' AS source, seq, topic, payload FROM feed_messages
        UNION ALL SELECT 'relay', seq, topic, payload FROM relay_messages
        UNION ALL SELECT 'gathered', seq, topic, payload FROM gathered_messages
        UNION ALL SELECT 'listed', seq, 'raw/price', payload FROM listed_prices
    )
),
record_fields AS NOT MATERIALIZED (
    SELECT
        *,
        doc ->> 'stationcode' AS stationcode,
        doc ->> 'fueltype' AS fueltype,
        numbers[1] AS price,
        IF(
            regexp_full_match(doc ->> 'lastupdated', '\d\d?/\d\d?/\d{4} +\d\d?:\d\d?:\d\d?'),
            try_strptime(doc ->> 'lastupdated', '%d/%m/%Y %H:%M:%S'),
            NULL
        ) AS lastupdated,
        doc ->> 'code' AS code,
        doc ->> 'stationid' AS stationid,
        doc ->> 'brandid' AS brandid,
        doc ->> 'brand' AS brand,
        doc ->> 'name' AS name,
        doc ->> 'address' AS address,
        IF(topic = 'clean/combined', numbers[2], numbers[4]) AS latitude,
        IF(topic = 'clean/combined', numbers[3], numbers[5]) AS longitude,
        [
            field[1] FOR field IN list_zip(json_keys(doc), json_extract_string(doc, '$.*'))
            IF coalesce(field[2], '') = ''
        ] AS empty_keys
    FROM (
        SELECT
            *,
            [
                IF(
                    regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(text AS DOUBLE)),
                    try_cast(text AS DOUBLE),
                    NULL
                )
                FOR text IN json_extract_string(
                    doc, ['$.price', '$.latitude', '$.longitude', '$.location.latitude', '$.location.longitude']
                )
            ] AS numbers
        FROM records
    )
),
price_records AS NOT MATERIALIZED (
    SELECT
        source, seq, stationcode, fueltype, price, lastupdated,
        CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(doc), ['stationcode', 'fueltype', 'price', 'lastupdated'])
                THEN 'missing_field'
            WHEN price IS NULL OR price NOT BETWEEN 0 AND 1000 THEN 'bad_price'
            WHEN lastupdated IS NULL THEN 'bad_timestamp'
            WHEN len(empty_keys) > 0 THEN 'empty_field'
        END AS flaw
    FROM record_fields
    WHERE topic = IF(source = 'relay', 'clean/price', 'raw/price')
),
station_records AS NOT MATERIALIZED (
    SELECT
        source, seq, code, stationid, brandid, brand, name, address, latitude, longitude,
        CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(
                json_keys(doc), ['stationid', 'brandid', 'brand', 'code', 'name', 'address', 'location']
            ) THEN 'missing_field'
            WHEN json_type(doc, '$.location') = 'OBJECT'
                AND NOT list_has_all(json_keys(doc, '$.location'), ['latitude', 'longitude']) THEN 'missing_field'
            WHEN (doc ->> 'location') <> '' AND (latitude IS NULL OR longitude IS NULL) THEN 'bad_coordinates'
            WHEN NOT list_has_all(['stationid', 'brandid'], empty_keys) THEN 'empty_field'
        END AS flaw
    FROM record_fields
    WHERE topic = IF(source = 'relay', 'clean/station', 'raw/station')
),
feed_prices AS (SELECT * EXCLUDE (source, flaw) FROM price_records WHERE source = 'feed' AND flaw IS NULL),
feed_stations AS (SELECT * EXCLUDE (source, flaw) FROM station_records WHERE source = 'feed' AND flaw IS NULL),
relay_prices AS (SELECT * EXCLUDE (source, flaw) FROM price_records WHERE source = 'relay' AND flaw IS NULL),
relay_stations AS (SELECT * EXCLUDE (source, flaw) FROM station_records WHERE source = 'relay' AND flaw IS NULL),
relay_combined AS (
    SELECT seq, fueltype, price, lastupdated, code, stationid, brandid, brand, name, address, latitude, longitude
    FROM record_fields
    WHERE source = 'relay' AND topic = 'clean/combined'
        AND code <> '' AND fueltype <> '' AND price IS NOT NULL AND lastupdated IS NOT NULL
),
sightings AS (
    SELECT snapshot_id, r.* EXCLUDE (source, flaw)
    FROM price_records r JOIN listed_prices USING (seq)
    WHERE source = 'listed' AND flaw IS NULL
),
-- The valid raw prices with the latest time before them: among all prices, and within their series.
marked_prices AS (
    SELECT
        *,
        max(lastupdated) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before,
        max(lastupdated) OVER (
            PARTITION BY stationcode, fueltype ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_in_series
    FROM feed_prices
),
-- What becomes of each valid raw price on its way into the store.
judged_prices AS (
    SELECT
        *,
        CASE
            WHEN lastupdated < greatest(latest_before, (FROM store_mark)) THEN 'stale'
            WHEN stationcode IN (SELECT code FROM stored_stations)
                OR seq > (SELECT min(s.seq) FROM feed_stations s WHERE s.code = stationcode) THEN 'stored'
            ELSE 'unknown_station'
        END AS outcome
    FROM marked_prices
),
price_batch AS (
    SELECT stationcode, fueltype, lastupdated, arg_max(price, seq) AS price, count(*) AS changes
    FROM relay_prices
    WHERE stationcode IN (SELECT code FROM stored_stations)
    GROUP BY ALL
)
