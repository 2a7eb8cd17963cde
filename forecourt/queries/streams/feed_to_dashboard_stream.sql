SELECT
    lastupdated::DATE AS price_day,
    fueltype,
    count(*) AS price_rows,
    count(DISTINCT stationcode) AS stations,
    avg(price) AS avg_price,
    min(price) AS min_price
FROM (
    FROM (FROM store_prices UNION ALL BY NAME FROM judged_prices WHERE outcome = 'stored')
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, lastupdated ORDER BY seq DESC NULLS LAST) = 1
)
WHERE lastupdated > TIMESTAMP '2023-10-12 00:00:00'
    AND stationcode IN (SELECT code FROM stored_stations UNION SELECT code FROM feed_stations)
GROUP BY ALL
