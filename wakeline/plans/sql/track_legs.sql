-- uses: track_fixes
WITH pairs AS (
    SELECT mmsi, lag(fix_time) OVER track AS start_time, fix_time AS end_time,
        lag(longitude) OVER track AS start_longitude, lag(latitude) OVER track AS start_latitude,
        longitude AS end_longitude, latitude AS end_latitude
    FROM track_fixes
    WINDOW track AS (PARTITION BY mmsi ORDER BY fix_time)
)
SELECT *, epoch(end_time - start_time)::BIGINT AS seconds,
    2 * 6371 * asin(sqrt(
        sin(radians(end_latitude - start_latitude) / 2) ^ 2
        + cos(radians(start_latitude)) * cos(radians(end_latitude))
            * sin(radians(end_longitude - start_longitude) / 2) ^ 2
    )) AS distance_km,
    distance_km * 3600 / seconds AS speed_kmh, seconds <= 1800 AND speed_kmh <= 100 AS plausible
FROM pairs
WHERE start_time IS NOT NULL
