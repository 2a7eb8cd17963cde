SELECT
    stationcode,
    count(*) AS valid_prices,
    count(*) FILTER (lastupdated >= greatest(latest_before, TIMESTAMP '2023-01-01 12:00:00')) AS passed_single,
    count(*) FILTER (lastupdated >= greatest(latest_in_series, TIMESTAMP '2023-01-01 12:00:00')) AS passed_series,
    passed_series - passed_single AS lost_prices
FROM marked_prices
GROUP BY stationcode
