SELECT
    min(price_date) AS first_date,
    max(price_date) AS last_date,
    count(DISTINCT price_date) AS days_observed,
    coalesce(last_date - first_date + 1 - days_observed, 0) AS days_missing,
    count(price_date) AS valid_rows,
    count(*) - valid_rows AS invalid_rows
FROM parsed_observations
