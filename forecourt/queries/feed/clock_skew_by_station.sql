WITH setters AS (
    SELECT lastupdated AS latest_before, arg_min(stationcode, seq) AS setter FROM feed_prices GROUP BY ALL
),
silenced AS (
    SELECT setter FROM marked_prices JOIN setters USING (latest_before)
    WHERE lastupdated < latest_before AND stationcode <> setter
)
SELECT
    stationcode,
    count(*) AS valid_prices,
    count(*) FILTER (lastupdated >= received_at + INTERVAL 1 SECOND) AS prices_ahead,
    greatest(max(trunc(epoch(lastupdated - received_at))), 0)::BIGINT AS longest_lead_seconds,
    (SELECT count(*) FROM silenced WHERE setter = stationcode) AS silenced_prices
FROM feed_prices JOIN feed_messages USING (seq)
GROUP BY stationcode
