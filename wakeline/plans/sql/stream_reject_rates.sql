-- uses: decoded_records
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS records,
    count(*) FILTER (reason = 'empty_payload') AS empty_payload,
    count(*) FILTER (reason = 'malformed_json') AS malformed_json,
    count(*) FILTER (reason = 'missing_required') AS missing_required,
    count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
    count(reason) / records AS reject_share, count(reason) * 10 > records AS alert
FROM decoded_records
GROUP BY hour_start
