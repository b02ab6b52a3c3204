-- uses: track_fixes
SELECT DISTINCT subscriber, f.*
FROM track_fixes f JOIN subscription_boxes
    ON latitude BETWEEN min_latitude AND max_latitude AND longitude BETWEEN min_longitude AND max_longitude
WHERE fix_time::DATE BETWEEN '2024-01-01' AND '2024-01-03' AND NOT isnan(max_latitude) AND NOT isnan(max_longitude)
