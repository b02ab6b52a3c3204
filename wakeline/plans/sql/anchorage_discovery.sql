-- uses: vessel_stops, usable_ports
WITH RECURSIVE offshore AS (
    SELECT mmsi, epoch(end_time - start_time) / 3600 AS hours,
        floor(64 * if(longitude = 180, -180, longitude))::INTEGER AS x, floor(64 * latitude)::INTEGER AS y
    FROM vessel_stops s
    WHERE NOT EXISTS (
        FROM usable_ports p
        WHERE radius_km >= 2 * 6371 * asin(least(1, sqrt(
            sin(radians(p.latitude - s.latitude) / 2) ^ 2
            + cos(radians(s.latitude)) * cos(radians(p.latitude))
                * sin(radians(p.longitude - s.longitude) / 2) ^ 2
        )))
    )
), reach AS (
    SELECT x, y, x AS to_x, y AS to_y FROM offshore
    UNION
    SELECT r.x, r.y, o.x, o.y
    FROM reach r JOIN offshore o ON o.y BETWEEN to_y - 1 AND to_y + 1 AND abs(o.x - to_x) IN (0, 1, 360 * 64 - 1)
), areas AS (
    SELECT x, y, min([to_x, to_y]) AS corner FROM reach GROUP BY ALL
)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(DISTINCT (x, y)) AS cells, count(*) AS stops,
    count(DISTINCT mmsi) AS vessels, sum(hours) AS stop_hours
FROM offshore JOIN areas USING (x, y)
GROUP BY corner
HAVING vessels >= 2
