-- uses: track_fixes
WITH states AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fix_time + INTERVAL 599 SECOND) AS check_time,
        epoch(check_time - fix_time) AS age,
        sog * 1.852 / 3600 * sin(radians(cog)) AS east, sog * 1.852 / 3600 * cos(radians(cog)) AS north
    FROM track_fixes
    QUALIFY age = min(age) OVER (PARTITION BY mmsi, check_time) AND sog >= 3 AND cog IS NOT NULL
), pairs AS (
    SELECT check_time, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, b.longitude - a.longitude AS eastward,
        (eastward - CASE WHEN abs(eastward) > 180 THEN sign(eastward) * 360.0 ELSE 0 END) * 111.195
            * cos(radians((a.latitude + b.latitude) / 2)) AS dx,
        (b.latitude - a.latitude) * 111.195 AS dy,
        dx + b.east * b.age - a.east * a.age AS x, dy + b.north * b.age - a.north * a.age AS y,
        b.east - a.east AS u, b.north - a.north AS v, -(x * u + y * v) / (u * u + v * v) AS t
    FROM states a JOIN states b USING (check_time)
    WHERE a.mmsi < b.mmsi AND sqrt(dx * dx + dy * dy) <= 5 AND (u <> 0 OR v <> 0)
)
SELECT check_time, mmsi_a, mmsi_b, sqrt((x + u * t) ^ 2 + (y + v * t) ^ 2) AS cpa_km, t AS tcpa_seconds
FROM pairs
WHERE cpa_km < 0.5 AND t BETWEEN 0 AND 600
