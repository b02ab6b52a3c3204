-- Without rejected_at, which is the time of the run.
-- uses: decoded_records
SELECT raw_value, topic, "partition", "offset" FROM decoded_records WHERE reason = 'empty_payload'
