WITH RECURSIVE links AS MATERIALIZED (
    SELECT code, other FROM station_distances WHERE km <= 1
),
reachable AS (
    FROM links
    UNION
    SELECT reachable.code, links.other FROM reachable JOIN links ON reachable.other = links.code
)
SELECT reachable.code, min(other) AS cluster_code, count(*) AS cluster_size, count(DISTINCT brand) AS cluster_brands
FROM reachable JOIN stored_stations s ON other = s.code
GROUP BY reachable.code
