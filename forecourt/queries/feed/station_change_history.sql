WITH starts AS (
    SELECT *
    FROM (FROM store_stations UNION ALL BY NAME FROM feed_stations)
    QUALIFY (brand, name, address, latitude, longitude) IS DISTINCT FROM
        lag((brand, name, address, latitude, longitude)) OVER (PARTITION BY code ORDER BY seq NULLS FIRST)
)
SELECT
    code, row_number() OVER versions::INT AS version_no, brand, name, address, latitude, longitude,
    seq AS from_seq, lead(seq) OVER versions AS to_seq, to_seq IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY code ORDER BY seq NULLS FIRST)
