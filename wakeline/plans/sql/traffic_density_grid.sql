-- uses: track_fixes, track_legs
WITH visits AS (
    SELECT mmsi, longitude, latitude, 1 AS fixes, 0 AS seconds FROM track_fixes
    UNION ALL SELECT mmsi, start_longitude, start_latitude, 0, seconds FROM track_legs WHERE plausible
    UNION ALL SELECT mmsi, end_longitude, end_latitude, 0, seconds FROM track_legs WHERE plausible
)
SELECT resolution, floor(longitude * resolution)::INT AS cell_x, floor(latitude * resolution)::INT AS cell_y,
    sum(fixes)::BIGINT AS fixes, count(DISTINCT mmsi) AS vessels, sum(seconds) / 7200 AS vessel_hours
FROM visits, unnest([1, 8, 64]) levels(resolution)
GROUP BY ALL
