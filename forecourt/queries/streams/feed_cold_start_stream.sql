WITH kept AS (
    SELECT stationcode AS code, fueltype, lastupdated, arg_max(price, seq) AS price
    FROM marked_prices
    WHERE lastupdated >= greatest(latest_before, TIMESTAMP '2023-01-01 12:00:00')
        AND seq > (SELECT min(s.seq) FROM feed_stations s WHERE s.code = stationcode)
    GROUP BY ALL
),
latest AS (
    SELECT * EXCLUDE (seq) FROM feed_stations QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq DESC) = 1
)
SELECT latest.*, count(price) AS price_rows, avg(price) AS avg_price, max(lastupdated) AS latest_update
FROM latest LEFT JOIN kept USING (code)
GROUP BY ALL
