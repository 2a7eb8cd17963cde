SELECT
    suburb, main_component, avg_price, latitude, longitude,
    CASE main_component WHEN 'Unleaded' THEN 'blue' WHEN 'Diesel' THEN 'green' WHEN 'Gas' THEN 'orange' ELSE 'red'
    END AS color,
    'Suburb: ' || suburb || '<br>Main Component: ' || main_component
        || '<br>Avg Price: ' || round(avg_price::DECIMAL(38, 6), 2) AS popup
FROM (SELECT suburb, main_component, avg(price) AS avg_price FROM wide WHERE main_component IS NOT NULL GROUP BY ALL)
JOIN (SELECT suburb, avg(latitude) AS latitude, avg(longitude) AS longitude FROM wide GROUP BY ALL) USING (suburb)
