-- uses: triaged_messages
SELECT date_trunc('hour', received_at) AS hour_start, outcome, message_type, count(*) AS messages
FROM triaged_messages
GROUP BY ALL
