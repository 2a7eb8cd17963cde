WITH batch AS (
    SELECT stationcode, fueltype, lastupdated, arg_max(price, seq) AS price
    FROM relay_prices p
    WHERE stationcode IN (SELECT code FROM store_stations)
        OR EXISTS (FROM relay_stations s WHERE s.code = p.stationcode AND s.seq < p.seq)
    GROUP BY ALL
),
rolled AS (
    SELECT
        *,
        lastupdated <= TIMESTAMP '2023-10-12 00:00:00'
            AND lastupdated < max(lastupdated) OVER (PARTITION BY stationcode, fueltype) AS moved
    FROM store_prices
),
merged AS (
    SELECT fueltype, lastupdated, coalesce(b.price, s.price) AS price, moved AND b.price IS NULL AS archived
    FROM rolled s FULL JOIN batch b USING (stationcode, fueltype, lastupdated)
)
SELECT
    date_trunc('month', lastupdated)::DATE AS price_month,
    fueltype,
    count(*) AS price_rows,
    count(*) FILTER (archived) AS archived_rows,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM merged
GROUP BY ALL
