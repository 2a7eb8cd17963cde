SELECT
    own.code, own.fueltype, own.price,
    count(rival.code) AS rival_count,
    count(*) FILTER (rival.price < own.price) AS cheaper_rivals,
    first(rival.code ORDER BY rival.price, rival.code) AS best_code,
    min(rival.price) AS best_price
FROM current_prices own
JOIN station_distances near ON near.code = own.code AND km <= 5
LEFT JOIN current_prices rival ON rival.code = near.other AND rival.fueltype = own.fueltype AND rival.code <> own.code
GROUP BY ALL
