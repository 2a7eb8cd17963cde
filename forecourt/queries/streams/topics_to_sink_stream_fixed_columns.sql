WITH fresh AS (
    SELECT seq, stationcode
    FROM price_records
    WHERE source = 'gathered' AND flaw IS NULL
    QUALIFY lastupdated >= greatest(max(lastupdated) OVER (ORDER BY seq), (FROM store_mark))
),
published AS (
    SELECT seq, topic FROM gathered_messages
    UNION ALL SELECT seq, 'clean/station' FROM station_records WHERE source = 'gathered' AND flaw IS NULL
    UNION ALL SELECT seq, 'clean/price' FROM fresh
    UNION ALL SELECT seq, 'clean/combined' FROM fresh WHERE stationcode IN (SELECT code FROM stored_stations)
)
SELECT
    snapshot_id,
    published.topic,
    element_no,
    IF(member = 'stations', payload ->> 'code', payload ->> 'stationcode') AS code,
    seq
FROM published JOIN gathered_messages USING (seq)
