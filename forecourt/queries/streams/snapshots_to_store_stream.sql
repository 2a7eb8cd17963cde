WITH announced AS (
    FROM station_records WHERE source = 'gathered' AND flaw IS NULL
),
known AS (
    SELECT code, min(coalesce(seq, 0)) AS since, first(brand ORDER BY seq DESC NULLS LAST) AS brand
    FROM (FROM store_stations UNION ALL BY NAME FROM announced)
    GROUP BY code
),
fresh AS (
    FROM price_records
    WHERE source = 'gathered' AND flaw IS NULL
    QUALIFY lastupdated >= greatest(max(lastupdated) OVER (ORDER BY seq), (FROM store_mark))
)
SELECT
    stationcode, fueltype, lastupdated, arg_max(fresh.price, seq) AS price, count(*) AS writes,
    price_id IS NULL AS is_new, brand
FROM fresh
JOIN known ON stationcode = code AND since < seq
LEFT JOIN stored_prices USING (stationcode, fueltype, lastupdated)
GROUP BY ALL
