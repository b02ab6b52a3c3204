-- Each fix once for each zone that holds it, with its place n in its vessel's track.
-- uses: track_fixes, zone_edges
SELECT zone_id, speed_limit, mmsi, fix_time, sog, n
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY fix_time) AS n FROM track_fixes)
    JOIN zone_edges ON floor(latitude) = degree
WHERE (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
GROUP BY ALL
HAVING count(*) % 2 = 1
