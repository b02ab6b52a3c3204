-- uses: feed_publish
SELECT subscriber, e.*
FROM feed_publish e, LATERAL (
    SELECT DISTINCT subscriber FROM subscription_boxes
    WHERE e.latitude BETWEEN min_latitude AND max_latitude AND e.longitude BETWEEN min_longitude AND max_longitude
        AND NOT isnan(max_latitude) AND NOT isnan(max_longitude)
)
