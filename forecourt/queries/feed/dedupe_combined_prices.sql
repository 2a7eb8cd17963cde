SELECT
    code, fueltype, lastupdated, min(seq) AS seq, arg_min(price, seq) AS price, arg_min_null(brand, seq) AS brand,
    count(*) AS copies, count(DISTINCT price) AS distinct_prices
FROM relay_combined
GROUP BY ALL
