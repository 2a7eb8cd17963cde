SELECT
    stationcode, fueltype,
    row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY seq) - 1 AS point_no,
    seq, lastupdated, price,
    'Station ' || stationcode || ' - ' || fueltype AS series_name
FROM price_records
WHERE source = 'feed' AND stationcode IS NOT NULL AND fueltype IS NOT NULL AND lastupdated IS NOT NULL
