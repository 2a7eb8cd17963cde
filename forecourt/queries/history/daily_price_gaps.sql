SELECT *, observed_days - priced_days AS gap_days
FROM (
    SELECT
        fuel_code,
        (SELECT count(DISTINCT price_date) FROM dated) AS observed_days,
        count(DISTINCT price_date) FILTER (price IS NOT NULL) AS priced_days
    FROM dated
    GROUP BY fuel_code
)
