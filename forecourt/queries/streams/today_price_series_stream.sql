SELECT
    stationcode, fueltype, 'Station ' || stationcode || ' - ' || fueltype AS series_name, count(*) AS points,
    arg_min(lastupdated, seq) AS first_time, arg_max(lastupdated, seq) AS last_time,
    arg_max_null(price, seq) AS last_price
FROM price_records JOIN listed_prices USING (seq)
WHERE source = 'listed'
    AND contains(payload ->> 'lastupdated', strftime(fetched_at, '%d/%m/%Y'))
    AND stationcode IS NOT NULL AND fueltype IS NOT NULL AND lastupdated IS NOT NULL
GROUP BY stationcode, fueltype
