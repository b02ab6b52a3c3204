-- uses: stream_live_fixes, zone_edges
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY fix_time) AS n FROM stream_live_fixes
), inside AS (
    SELECT mmsi, n, zone_id
    FROM numbered JOIN zone_edges ON floor(latitude) = degree
    WHERE (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), was_inside AS (
    SELECT mmsi, n + 1 AS n, zone_id FROM inside
), changes AS (
    SELECT *, 'enter' AS transition FROM (FROM inside EXCEPT FROM was_inside)
    UNION ALL
    SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside)
)
SELECT mmsi, fix_time, zone_id, transition FROM changes JOIN numbered USING (mmsi, n)
