WITH counts AS (
    SELECT 'observations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM observations
    UNION ALL BY NAME SELECT 'prices' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM finite_prices
    UNION ALL BY NAME SELECT 'fuels' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fuels
    UNION ALL BY NAME SELECT 'stations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM finite_stations
    UNION ALL BY NAME SELECT 'companies' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM companies
    UNION ALL BY NAME SELECT 'wide' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * EXCLUDE (price_hour, price_minute, company_source), price_hour AS price_time FROM wide)
)
SELECT table_name, column_name, row_count, row_count - present AS missing_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
