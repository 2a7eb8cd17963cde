SELECT seq, flaw AS reject_reason, s.* EXCLUDE (seq)
FROM station_records LEFT JOIN feed_stations s USING (seq)
WHERE source = 'feed'
