-- Without processed_at, which is the time of the run.
-- uses: decoded_records
SELECT * EXCLUDE (logged_at, raw_value, reason) FROM decoded_records WHERE reason IS DISTINCT FROM 'empty_payload'
