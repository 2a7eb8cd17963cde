SELECT
    topic, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (coalesce(payload, '') = '') AS empty_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM feed_messages
GROUP BY ALL
