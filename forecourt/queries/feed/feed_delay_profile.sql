SELECT
    date_trunc('hour', received_at) AS hour_start, count(*) AS prices, min(delay) AS min_delay,
    quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.5) AS q2, quantile_cont(delay, 0.75) AS q3,
    max(delay) AS max_delay
FROM (
    SELECT *, trunc(epoch(received_at - lastupdated))::BIGINT AS delay FROM feed_prices JOIN feed_messages USING (seq)
)
GROUP BY ALL
