SELECT feed_prices.*, release_seq IS NOT NULL AS released, release_seq, brand
FROM feed_prices
LEFT JOIN (
    SELECT code, min(seq) AS release_seq, arg_min(brand, seq) AS brand FROM feed_stations GROUP BY code
) ON stationcode = code
WHERE stationcode NOT IN (SELECT code FROM stored_stations) AND (release_seq IS NULL OR release_seq > seq)
