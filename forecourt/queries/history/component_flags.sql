SELECT
    observation_no, fuel_code, price, main_component,
    main_component IS NOT DISTINCT FROM 'Diesel' AS main_component_diesel,
    main_component IS NOT DISTINCT FROM 'Gas' AS main_component_gas,
    main_component IS NOT DISTINCT FROM 'Synthetic' AS main_component_synthetic,
    main_component IS NOT DISTINCT FROM 'Unleaded' AS main_component_unleaded
FROM observations
LEFT JOIN finite_prices ON observation_no = observation
LEFT JOIN fuels ON fuel_code = fuel
