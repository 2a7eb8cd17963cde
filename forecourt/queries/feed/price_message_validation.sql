SELECT seq, flaw AS reject_reason, p.* EXCLUDE (seq)
FROM price_records LEFT JOIN feed_prices p USING (seq)
WHERE source = 'feed'
