SELECT
    b.*,
    s.price AS old_price,
    s.price_id AS stored_price_id,
    CASE
        WHEN s.price_id IS NULL THEN 'inserted'
        WHEN b.price = s.price THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM price_batch b LEFT JOIN store_prices s USING (stationcode, fueltype, lastupdated)
