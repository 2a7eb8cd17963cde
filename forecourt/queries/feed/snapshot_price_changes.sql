WITH counted AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, stationcode, fueltype ORDER BY seq DESC) = 1
),
compared AS (
    SELECT *, lag(price) OVER series AS previous_price, lag(lastupdated) OVER series AS previous_time
    FROM counted
    WINDOW series AS (PARTITION BY stationcode, fueltype ORDER BY seq)
)
SELECT
    snapshot_id, stationcode, fueltype,
    CASE
        WHEN previous_time IS NULL THEN 'first'
        WHEN lastupdated > previous_time THEN 'newer'
        WHEN lastupdated < previous_time THEN 'older'
        WHEN price <> previous_price THEN 'revised'
    END AS change_kind,
    price, lastupdated, previous_price, previous_time
FROM compared
WHERE change_kind IS NOT NULL
