WITH known AS (
    SELECT *, IF(price IS NULL, NULL, row_number() OVER (ORDER BY price, stationcode, fueltype)) AS place
    FROM store_prices
    WHERE stationcode IN (SELECT code FROM stored_stations)
),
calendar AS (
    SELECT unnest(generate_series(min(lastupdated)::DATE, max(lastupdated)::DATE, INTERVAL 1 DAY)) AS day FROM known
)
SELECT
    day::DATE AS price_day,
    avg(price) AS period_avg_price,
    count(DISTINCT stationcode) AS period_stations,
    min(price) AS period_min_price,
    arg_min(fueltype, place) AS period_cheapest_fueltype,
    avg(price) FILTER (lastupdated >= day) AS today_avg_price,
    count(DISTINCT stationcode) FILTER (lastupdated >= day) AS today_stations,
    min(price) FILTER (lastupdated >= day) AS today_min_price,
    arg_min(fueltype, place) FILTER (lastupdated >= day) AS today_cheapest_fueltype
FROM calendar
LEFT JOIN known ON lastupdated > day - INTERVAL 30 DAY AND lastupdated < day + INTERVAL 1 DAY
GROUP BY day
