-- uses: track_legs
SELECT mmsi, end_time::DATE AS fix_day, count(*) AS legs, count(*) FILTER (jump) AS jumps,
    max(distance_km) FILTER (jump) AS max_jump_km,
    count(DISTINCT (floor(end_longitude), floor(end_latitude))) FILTER (jump) AS cells
FROM (SELECT *, distance_km > 50 AND speed_kmh > 100 AS jump FROM track_legs)
GROUP BY ALL
HAVING jumps >= 10
