-- uses: segment_fixes
WITH pieces AS (
    SELECT mmsi, segment_no, min(fix_time) AS start_time, max(fix_time) AS end_time, count(*) AS fixes,
        coalesce(sum(distance_km), 0) AS distance_km,
        arg_min(struct_pack(longitude, latitude), fix_time) AS a,
        arg_max(struct_pack(longitude, latitude), fix_time) AS b
    FROM segment_fixes
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b),
    2 * 6371 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    )) AS straight_km
FROM pieces
