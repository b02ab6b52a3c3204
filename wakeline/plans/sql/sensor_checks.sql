-- uses: track_fixes, track_legs
WITH straight AS (
    SELECT l.mmsi, distance_km, (a.sog + b.sog) / 2 * 1.852 * seconds / 3600 AS reported_km,
        atan2(
            sin(radians(b.longitude - a.longitude)) * cos(radians(b.latitude)),
            cos(radians(a.latitude)) * sin(radians(b.latitude))
                - sin(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude - a.longitude))
        ) AS made_good,
        radians(b.cog) - made_good AS course_error, radians(b.heading) - made_good AS heading_error
    FROM track_legs l
        JOIN track_fixes a ON a.mmsi = l.mmsi AND a.fix_time = start_time
        JOIN track_fixes b ON b.mmsi = l.mmsi AND b.fix_time = end_time
    WHERE plausible AND distance_km >= 0.2 AND reported_km IS NOT NULL
        AND (abs(b.cog - a.cog) <= 20 OR abs(b.cog - a.cog) >= 340)
)
SELECT mmsi, count(*) AS legs, sum(reported_km) / sum(distance_km) AS speed_ratio,
    degrees(atan2(sum(sin(course_error)), sum(cos(course_error)))) AS course_offset,
    degrees(atan2(sum(sin(heading_error)), sum(cos(heading_error)))) AS heading_offset,
    legs >= 20 AND (abs(speed_ratio - 1) > 0.2 OR greatest(abs(course_offset), abs(heading_offset)) > 15) AS suspect
FROM straight
GROUP BY mmsi
