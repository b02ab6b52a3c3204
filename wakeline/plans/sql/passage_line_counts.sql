-- uses: track_legs
WITH sided AS (
    SELECT line_id, mmsi, end_time, longitude_b - longitude_a AS dx, latitude_b - latitude_a AS dy,
        end_longitude - start_longitude AS lx, end_latitude - start_latitude AS ly,
        dx * (start_latitude - latitude_a) - dy * (start_longitude - longitude_a) >= 0 AS starts_left,
        dx * (end_latitude - latitude_a) - dy * (end_longitude - longitude_a) >= 0 AS ends_left,
        sign(lx * (latitude_a - start_latitude) - ly * (longitude_a - start_longitude)) AS side_a,
        sign(lx * (latitude_b - start_latitude) - ly * (longitude_b - start_longitude)) AS side_b
    FROM track_legs, passage_lines
    WHERE plausible AND abs(lx) <= 180 AND isfinite(dx + dy)
)
SELECT line_id, end_time::DATE AS crossing_day, CASE WHEN ends_left THEN 'to_left' ELSE 'to_right' END AS direction,
    count(*) AS crossings, count(DISTINCT mmsi) AS vessels
FROM sided
WHERE starts_left <> ends_left AND side_a * side_b <= 0
GROUP BY ALL
