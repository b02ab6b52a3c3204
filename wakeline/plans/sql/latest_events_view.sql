-- uses: decoded_records
SELECT * EXCLUDE (logged_at, raw_value, reason), logged_at AS processed_at
FROM decoded_records
WHERE reason IS DISTINCT FROM 'empty_payload'
ORDER BY processed_at DESC, topic, "partition", "offset" DESC
LIMIT 10
