-- uses: track_fixes
WITH paired AS (
    SELECT *, lag(struct_pack(fix_time, longitude, latitude, sog)) OVER (PARTITION BY mmsi ORDER BY fix_time) AS p
    FROM track_fixes
    WHERE sog IS NOT NULL
), marked AS (
    SELECT *, p.sog < 0.5 AND epoch(fix_time - p.fix_time) <= 1800 AND 2 * 6371 * asin(sqrt(
        sin(radians(latitude - p.latitude) / 2) ^ 2
        + cos(radians(p.latitude)) * cos(radians(latitude))
            * sin(radians(longitude - p.longitude) / 2) ^ 2
    )) <= 1 AS continues
    FROM paired
    WHERE sog < 0.5
), numbered AS (
    SELECT *, max(struct_pack(fix_time, longitude, latitude)) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY mmsi ORDER BY fix_time) AS s
    FROM marked
)
SELECT mmsi, s.fix_time AS start_time, max(fix_time) AS end_time, count(*) AS fixes,
    s.longitude AS longitude, s.latitude AS latitude,
    max(2 * 6371 * asin(sqrt(
        sin(radians(n.latitude - s.latitude) / 2) ^ 2
        + cos(radians(s.latitude)) * cos(radians(n.latitude))
            * sin(radians(n.longitude - s.longitude) / 2) ^ 2
    ))) AS drift_km
FROM numbered n
GROUP BY mmsi, s
HAVING epoch(end_time - start_time) >= 1800
