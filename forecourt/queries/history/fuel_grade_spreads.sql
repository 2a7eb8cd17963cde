WITH means AS (
    SELECT service_station_no, company, price_date, fuel_code, avg(price) AS mean
    FROM located
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT company, grade.fuel_code, count(*) AS station_days, avg(grade.mean - base.mean) AS avg_spread
FROM means grade JOIN means base USING (service_station_no, company, price_date)
WHERE base.fuel_code = 'U91' AND grade.fuel_code <> 'U91'
GROUP BY ALL
