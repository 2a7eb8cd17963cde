SELECT
    price_date,
    avg(price) FILTER (fuel_code = 'DL') AS price_dl,
    avg(price) FILTER (fuel_code = 'E10') AS price_e10,
    avg(price) FILTER (fuel_code = 'LPG') AS price_lpg,
    avg(price) FILTER (fuel_code = 'P95') AS price_p95,
    avg(price) FILTER (fuel_code = 'P98') AS price_p98,
    avg(price) FILTER (fuel_code = 'PDL') AS price_pdl,
    avg(price) FILTER (fuel_code = 'SY5') AS price_sy5,
    avg(price) FILTER (fuel_code = 'U91') AS price_u91
FROM dated
GROUP BY ALL
