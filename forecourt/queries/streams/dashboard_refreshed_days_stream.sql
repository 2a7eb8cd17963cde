SELECT
    lastupdated::DATE AS price_day,
    fueltype,
    count(*) AS price_rows,
    count(DISTINCT code) AS stations,
    avg(price) AS avg_price,
    min(price) AS min_price
FROM (
    FROM (FROM period_rows UNION ALL BY NAME FROM relay_combined)
    WHERE lastupdated > TIMESTAMP '2023-10-12 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY code, fueltype, lastupdated ORDER BY seq IS NULL, seq DESC) = 1
)
GROUP BY ALL
