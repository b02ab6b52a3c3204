-- uses: track_fixes, track_legs
WITH inside AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, start_time) + to_minutes(ahead) AS grid_time,
        epoch(grid_time - start_time) / seconds AS part, end_longitude - start_longitude AS eastward,
        start_longitude + (eastward - CASE WHEN abs(eastward) > 180 THEN sign(eastward) * 360.0 ELSE 0 END) * part AS x
    FROM track_legs, unnest([10, 20, 30]) steps(ahead)
    WHERE plausible AND grid_time < end_time
)
SELECT mmsi, grid_time, CASE WHEN x >= 180 THEN x - 360 WHEN x < -180 THEN x + 360 ELSE x END AS longitude,
    start_latitude + (end_latitude - start_latitude) * part AS latitude, true AS interpolated
FROM inside
UNION ALL
SELECT mmsi, fix_time, longitude, latitude, false FROM track_fixes WHERE epoch(fix_time) % 600 = 0
