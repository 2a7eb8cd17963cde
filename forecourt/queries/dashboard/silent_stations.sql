SELECT
    code, brand, name, count(price_id) AS price_rows, max(lastupdated) AS last_update,
    (DATE '2023-11-08' - last_update::DATE)::INT AS silent_days
FROM stored_stations LEFT JOIN stored_prices ON stationcode = code
GROUP BY code, brand, name
HAVING count(*) FILTER (lastupdated > TIMESTAMP '2023-10-09 00:00:00') = 0
