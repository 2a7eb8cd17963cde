SELECT
    table_name, row_no::INT AS row_no, table_rows, company, founded, hq_country, source, fuel, name, main_component,
    observation_no, service_station_no, price_date, price_time, observation, fuel_code, price, brand, suburb,
    latitude, longitude
FROM (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS table_rows
    FROM (
        SELECT 'companies' AS table_name, row_number() OVER (ORDER BY t) AS row_no, * FROM companies t
        UNION ALL BY NAME SELECT 'fuels' AS table_name, row_number() OVER (ORDER BY t) AS row_no, * FROM fuels t
        UNION ALL BY NAME
        SELECT 'observations' AS table_name, row_number() OVER (ORDER BY t) AS row_no, * FROM observations t
        UNION ALL BY NAME
        SELECT 'prices' AS table_name, row_number() OVER (ORDER BY t) AS row_no, * FROM finite_prices t
        UNION ALL BY NAME
        SELECT 'stations' AS table_name, row_number() OVER (ORDER BY t) AS row_no, * FROM finite_stations t
    )
)
WHERE row_no <= 5
