WITH by_key AS (
    SELECT
        stationcode,
        fueltype,
        lastupdated,
        max(seq) AS newest_seq,
        arg_max(price, seq) AS newest_price,
        arg_max(price, seq) FILTER (outcome = 'stored') AS live_price,
        stationcode IN (SELECT code FROM stored_stations UNION SELECT code FROM feed_stations) AS known
    FROM judged_prices
    GROUP BY stationcode, fueltype, lastupdated
)
SELECT
    seq,
    stationcode,
    fueltype,
    lastupdated,
    j.price,
    j.outcome AS reason,
    CASE
        WHEN NOT known THEN 'waiting'
        WHEN seq < newest_seq THEN 'superseded'
        WHEN live_price IS NULL AND price_id IS NULL THEN 'inserted'
        WHEN coalesce(live_price, s.price) = j.price THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    IF(known, newest_price, s.price) AS final_price
FROM judged_prices j
JOIN by_key USING (stationcode, fueltype, lastupdated)
LEFT JOIN store_prices s USING (stationcode, fueltype, lastupdated)
WHERE j.outcome <> 'stored'
