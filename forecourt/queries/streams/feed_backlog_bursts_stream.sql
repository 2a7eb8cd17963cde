WITH numbered AS (
    SELECT
        seq,
        count(*) FILTER (topic = 'raw/price')
            OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) // 500 + 1 AS burst_no
    FROM feed_messages
    WHERE topic IN ('raw/station', 'raw/price')
),
additions AS (
    SELECT min(seq) AS seq
    FROM judged_prices ANTI JOIN stored_prices USING (stationcode, fueltype, lastupdated)
    WHERE outcome = 'stored'
    GROUP BY stationcode, fueltype, lastupdated
)
SELECT
    burst_no,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) FILTER (outcome IS NULL AND code IS NULL) AS flawed_messages,
    count(code) AS station_writes,
    count(*) FILTER (outcome = 'stale') AS stale_prices,
    count(*) FILTER (outcome = 'unknown_station') AS unknown_station_prices,
    count(*) FILTER (outcome = 'stored') AS price_writes,
    count(*) FILTER (seq IN (FROM additions)) AS new_prices,
    greatest(max(max(lastupdated)) OVER (ORDER BY burst_no), (FROM store_mark)) AS end_mark
FROM numbered LEFT JOIN judged_prices USING (seq) LEFT JOIN feed_stations USING (seq)
GROUP BY burst_no
