SELECT
    snapshot_id,
    body IS NOT NULL AS readable,
    IF(readable, coalesce(json_array_length(body, '$.stations'), 0), NULL)::INT AS station_count,
    IF(readable, coalesce(json_array_length(body, '$.prices'), 0), NULL)::INT AS price_count,
    IF(readable, coalesce(recent, 0), NULL)::INT AS recent_price_count
FROM bodies
LEFT JOIN (
    SELECT snapshot_id, count(*) AS recent
    FROM listed_prices
    WHERE element_time >= fetched_at - INTERVAL 30 DAY
    GROUP BY ALL
) USING (snapshot_id)
