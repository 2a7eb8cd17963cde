WITH elements AS (
    SELECT *, IF(member = 'stations', payload, NULL) AS station, IF(member = 'prices', payload, NULL) AS listed
    FROM snapshot_elements
)
SELECT
    snapshot_id, e.member AS target, element_no,
    station ->> 'brand' AS brand,
    station ->> 'name' AS name,
    station ->> 'address' AS address,
    station ->> '$.location.latitude' AS latitude,
    station ->> '$.location.longitude' AS longitude,
    stationcode, fueltype, price,
    listed ->> 'lastupdated' AS lastupdated
FROM elements e
LEFT JOIN listed_prices USING (snapshot_id, member, element_no)
LEFT JOIN (FROM price_records WHERE source = 'listed') USING (seq)
