SELECT
    fueltype, isodow(lastupdated)::INT AS weekday_no, hour(lastupdated)::INT AS price_hour,
    count(*) FILTER (change > 0) AS rises,
    count(*) FILTER (change < 0) AS cuts,
    count(*) FILTER (change = 0) AS unchanged,
    avg(change) FILTER (change > 0) AS avg_rise,
    avg(-change) FILTER (change < 0) AS avg_cut
FROM (
    SELECT *, price - lag(price) OVER (PARTITION BY stationcode, fueltype ORDER BY lastupdated) AS change
    FROM store_prices
    WHERE price IS NOT NULL
)
WHERE change IS NOT NULL
GROUP BY ALL
