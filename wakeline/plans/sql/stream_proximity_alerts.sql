-- uses: stream_live_fixes
WITH contacts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, least(a.fix_time, b.fix_time)) AS window_start,
        a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, 2 * 6371 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        )) AS km
    FROM stream_live_fixes a JOIN stream_live_fixes b
        ON b.fix_time BETWEEN a.fix_time - INTERVAL 120 SECOND AND a.fix_time + INTERVAL 120 SECOND
    WHERE a.mmsi < b.mmsi AND a.sog >= 3 AND b.sog >= 3
)
SELECT window_start, mmsi_a, mmsi_b, count(*) AS contacts, min(km) AS min_distance_km
FROM contacts
WHERE km <= 1
GROUP BY ALL
