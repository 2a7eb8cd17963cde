SELECT
    lastupdated::DATE AS price_day,
    false AS archived,
    count(*) FILTER (NOT pending) AS settled_rows,
    count(*) FILTER (pending) AS pending_rows,
    bool_or(pending)::BIGINT AS pending_commits,
    min(lastupdated) AS first_update,
    max(lastupdated) AS last_update
FROM (SELECT lastupdated, false AS pending FROM store_prices UNION ALL SELECT lastupdated, true FROM price_batch)
GROUP BY price_day
