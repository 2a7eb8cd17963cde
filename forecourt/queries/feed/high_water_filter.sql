SELECT
    seq, stationcode, fueltype, price, lastupdated,
    greatest(latest_before, TIMESTAMP '2023-01-01 12:00:00') AS mark_before,
    lastupdated >= mark_before AS passed
FROM marked_prices
