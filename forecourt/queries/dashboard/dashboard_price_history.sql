SELECT
    row_number() OVER (ORDER BY code, fueltype, lastupdated DESC) AS row_no,
    fueltype, price, lastupdated, strftime(lastupdated, '%d/%m/%Y %H:%M:%S') AS lastupdated_text,
    code, stationid, brandid, brand, name, address, latitude, longitude
FROM period_rows
