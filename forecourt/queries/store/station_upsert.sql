SELECT
    * EXCLUDE (seq),
    count(seq) OVER (PARTITION BY code) AS changes,
    CASE
        WHEN seq IS NULL THEN 'kept'
        WHEN code IN (SELECT code FROM stored_stations) THEN 'overwritten'
        ELSE 'inserted'
    END AS merge_action
FROM (FROM store_stations UNION ALL BY NAME FROM relay_stations)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq IS NULL, seq DESC) = 1
