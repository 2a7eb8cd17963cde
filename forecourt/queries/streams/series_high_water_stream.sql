SELECT
    seq, stationcode, fueltype, price, lastupdated,
    greatest(latest_in_series, coalesce(stored_mark, TIMESTAMP '2023-01-01 12:00:00')) AS mark_before,
    lastupdated >= mark_before AS passed
FROM marked_prices
LEFT JOIN (
    SELECT stationcode, fueltype, max(lastupdated) AS stored_mark FROM stored_prices GROUP BY ALL
) USING (stationcode, fueltype)
