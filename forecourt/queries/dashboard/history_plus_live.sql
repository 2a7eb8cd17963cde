SELECT
    * EXCLUDE (seq),
    IF(seq IS NULL, 'history', 'live') AS origin,
    count(*) OVER (PARTITION BY code, fueltype, lastupdated) AS versions
FROM (FROM period_rows UNION ALL BY NAME FROM relay_combined)
QUALIFY row_number() OVER (PARTITION BY code, fueltype, lastupdated ORDER BY seq IS NULL, seq DESC) = 1
