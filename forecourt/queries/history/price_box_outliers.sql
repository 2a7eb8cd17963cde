SELECT
    fuel_name, observation_no, service_station_no, fuel_code, price, side,
    IF(side = 'low', low_fence, high_fence) AS fence
FROM fenced
WHERE side IS NOT NULL
