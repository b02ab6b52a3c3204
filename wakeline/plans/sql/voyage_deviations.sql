-- uses: port_voyages
SELECT origin_id, destination_id, mmsi, departure, arrival, hours, distance_km,
    median(hours) OVER route AS usual_hours, median(distance_km) OVER route AS usual_distance_km,
    count(*) OVER route AS route_voyages,
    CASE
        WHEN route_voyages < 3 THEN 'thin_route'
        WHEN distance_km > 1.5 * usual_distance_km THEN 'detour'
        WHEN hours > 1.5 * usual_hours THEN 'delay'
        ELSE 'usual'
    END AS kind
FROM port_voyages
WHERE complete
WINDOW route AS (PARTITION BY origin_id, destination_id)
