-- Without partition, offset and processed_at, which the run decides.
-- uses: feed_publish
SELECT * REPLACE (base_date_time::TIMESTAMP AS base_date_time), 'ais-events' AS topic
FROM feed_publish
WHERE latitude BETWEEN -10 AND 60 AND longitude BETWEEN -30 AND 60
