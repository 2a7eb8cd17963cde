WITH outcomes AS (
    SELECT seq, coalesce(flaw, 'accepted') AS verdict FROM station_records WHERE source = 'feed'
    UNION ALL
    SELECT seq, flaw FROM price_records WHERE source = 'feed' AND flaw IS NOT NULL
    UNION ALL
    SELECT
        seq,
        CASE
            WHEN lastupdated < greatest(latest_before, (FROM store_mark)) THEN 'stale'
            WHEN stationcode NOT IN (SELECT code FROM stored_stations) THEN 'unknown_station'
            ELSE 'accepted'
        END
    FROM marked_prices
)
SELECT
    received_at::DATE AS received_day, topic, coalesce(verdict, 'ignored') AS outcome,
    count(*) AS messages, min(seq) AS first_seq
FROM feed_messages LEFT JOIN outcomes USING (seq)
GROUP BY ALL
