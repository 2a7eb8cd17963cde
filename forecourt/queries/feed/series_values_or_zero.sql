SELECT
    seq, stationcode, fueltype,
    row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY seq) - 1 AS entry_no,
    coalesce(price, 0) AS entry_value,
    price IS NULL AS defaulted
FROM price_records
WHERE source = 'feed' AND stationcode IS NOT NULL AND fueltype IS NOT NULL
