SELECT
    row_number() OVER (
        ORDER BY observation_no, fuel_code, price, service_station_no, price_date, price_time
    )::INT AS row_no,
    observation_no, service_station_no, price_date, price_time, fuel_code, price
FROM observations LEFT JOIN finite_prices ON observation_no = observation
QUALIFY row_no <= 20
