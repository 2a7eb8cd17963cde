SELECT
    'observation_without_price' AS check_name, count(*) AS checked_rows,
    count(*) FILTER (NOT EXISTS (FROM prices WHERE observation = observation_no)) AS failing_rows
FROM observations
UNION ALL
SELECT 'observation_without_station', count(*),
    count(*) FILTER (NOT EXISTS (FROM stations s WHERE s.service_station_no = o.service_station_no))
FROM observations o
UNION ALL
SELECT 'repeated_observation_no', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(observation_no) OVER (PARTITION BY observation_no) AS copies FROM observations)
UNION ALL
SELECT 'price_without_observation', count(*),
    count(*) FILTER (NOT EXISTS (FROM observations WHERE observation_no = observation))
FROM prices
UNION ALL
SELECT 'price_without_fuel', count(*), count(*) FILTER (NOT EXISTS (FROM fuels WHERE fuel = fuel_code)) FROM prices
UNION ALL
SELECT 'station_without_company', count(*), count(*) FILTER (NOT EXISTS (FROM companies WHERE company = brand))
FROM stations
UNION ALL
SELECT 'repeated_station_no', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(service_station_no) OVER (PARTITION BY service_station_no) AS copies FROM stations)
