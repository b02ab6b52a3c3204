-- uses: track_fixes, usable_ports
WITH in_port AS (
    SELECT mmsi, fix_time, port_id, 2 * 6371 * asin(sqrt(
        sin(radians(p.latitude - f.latitude) / 2) ^ 2
        + cos(radians(f.latitude)) * cos(radians(p.latitude))
            * sin(radians(p.longitude - f.longitude) / 2) ^ 2
    )) AS km
    FROM track_fixes f JOIN usable_ports p
        ON f.latitude BETWEEN p.latitude - radius_km / 111 AND p.latitude + radius_km / 111
    WHERE km <= radius_km
    QUALIFY row_number() OVER (PARTITION BY mmsi, fix_time ORDER BY km, port_id) = 1
), marked AS (
    SELECT mmsi, fix_time, port_id,
        port_id = lag(port_id) OVER track AND epoch(fix_time - lag(fix_time) OVER track) <= 21600 AS continues
    FROM track_fixes LEFT JOIN in_port USING (mmsi, fix_time)
    WINDOW track AS (PARTITION BY mmsi ORDER BY fix_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY fix_time) AS run FROM marked
)
SELECT mmsi, min(fix_time) AS arrival, max(fix_time) AS departure, port_id, count(*) AS fixes
FROM numbered
GROUP BY mmsi, run, port_id
HAVING epoch(departure - arrival) >= 1800
