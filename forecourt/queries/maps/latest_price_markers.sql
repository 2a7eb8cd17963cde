SELECT
    code, fueltype, lastupdated, price, latitude, longitude,
    CASE fueltype
        WHEN 'DL' THEN 'blue' WHEN 'E10' THEN 'green' WHEN 'LPG' THEN 'orange' WHEN 'P95' THEN 'beige'
        WHEN 'P98' THEN 'purple' WHEN 'PDL' THEN 'gray' WHEN 'U91' THEN 'lightgreen' ELSE 'white'
    END AS color,
    'Fuel type: ' || fueltype || '<br>Price: ' || round(price::DECIMAL(38, 6), 2)
        || '<br>Lastupdated At:' || strftime(lastupdated, '%Y-%m-%d %H:%M:%S') AS popup
FROM period_rows
QUALIFY row_number() OVER (PARTITION BY code, fueltype ORDER BY lastupdated DESC) = 1
