-- uses: track_fixes, track_legs
SELECT l.mmsi, start_time, end_time, start_longitude, start_latitude, seconds, distance_km,
    (SELECT count(DISTINCT o.mmsi) FROM track_fixes o
     WHERE floor(o.longitude) = floor(start_longitude) AND floor(o.latitude) = floor(start_latitude)
        AND date_trunc('hour', o.fix_time) = date_trunc('hour', start_time) + INTERVAL 1 HOUR) AS others_heard
FROM track_legs l JOIN track_fixes f ON f.mmsi = l.mmsi AND fix_time = start_time
WHERE seconds > 7200 AND sog >= 1
