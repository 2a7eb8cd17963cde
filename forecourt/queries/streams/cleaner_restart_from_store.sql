WITH sessions AS (
    SELECT seq, IF(received_at < TIMESTAMP '2023-11-10 12:00:00', 1, 2) AS session_no FROM feed_messages
),
first_announced AS (
    SELECT code, min((session_no, seq)) AS arrival FROM feed_stations JOIN sessions USING (seq) GROUP BY code
),
arrivals AS (
    SELECT
        seq, session_no, stationcode, lastupdated,
        lastupdated = max(lastupdated) OVER (PARTITION BY session_no ORDER BY seq) AS newest,
        stationcode IN (SELECT code FROM stored_stations) OR coalesce(arrival < (session_no, seq), false) AS known
    FROM feed_prices JOIN sessions USING (seq) LEFT JOIN first_announced ON code = stationcode
),
marks AS (
    SELECT 1 AS session_no, mark AS start_mark FROM store_mark
    UNION ALL
    SELECT 2, greatest(max(lastupdated), (FROM store_mark)) FROM arrivals WHERE session_no = 1 AND newest AND known
)
SELECT
    seq, session_no, start_mark, stationcode, lastupdated,
    CASE WHEN NOT newest OR lastupdated < start_mark THEN 'stale' WHEN known THEN 'stored' ELSE 'unknown_station'
    END AS outcome
FROM arrivals JOIN marks USING (session_no)
