SELECT *, count(category) OVER (PARTITION BY attribute) AS distinct_count
FROM (
    SELECT 'hq_country' AS attribute, hq_country AS category FROM companies
    UNION SELECT 'main_component', main_component FROM fuels
    UNION SELECT 'fuel_code', fuel_code FROM prices
    UNION SELECT 'fueltype', fueltype FROM stored_prices
)
