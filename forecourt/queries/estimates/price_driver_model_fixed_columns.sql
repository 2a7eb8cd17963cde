WITH examples AS (
    SELECT *, IF(day(price_date) % 5 = 0, NULL, price) AS training_price
    FROM located
    WHERE price IS NOT NULL AND fuel_code IS NOT NULL AND price_date IS NOT NULL
)
SELECT
    observation_no, service_station_no, fuel_code, price_date, price,
    coalesce(avg(training_price) OVER (PARTITION BY fuel_code), avg(training_price) OVER ()) AS baseline_price
FROM examples
QUALIFY training_price IS NULL AND baseline_price IS NOT NULL
