-- uses: port_calls, vessel_stops, usable_ports
WITH ranged AS (
    SELECT mmsi, start_time, end_time, port_id, radius_km, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(p.latitude - s.latitude) / 2) ^ 2
        + cos(radians(s.latitude)) * cos(radians(p.latitude))
            * sin(radians(p.longitude - s.longitude) / 2) ^ 2
    ))) AS km
    FROM vessel_stops s JOIN usable_ports p
        ON abs(s.latitude - p.latitude) * 111 <= greatest(radius_km, 0) + 50
    QUALIFY km <= radius_km + 50 AND NOT bool_or(km <= radius_km) OVER (PARTITION BY mmsi, start_time)
), arrivals AS (
    SELECT *, lag(departure, 1, '-infinity') OVER (PARTITION BY mmsi ORDER BY arrival) AS since FROM port_calls
), waits AS (
    SELECT a.port_id, arrival, coalesce(sum(epoch(least(end_time, arrival) - start_time)), 0) / 3600 AS waited
    FROM arrivals a LEFT JOIN ranged r
        ON r.mmsi = a.mmsi AND r.port_id = a.port_id AND start_time BETWEEN since AND arrival
    GROUP BY a.mmsi, a.port_id, arrival
)
SELECT port_id, arrival::DATE AS port_day, count(*) AS arrivals,
    count(*) FILTER (waited > 0) AS waiting_arrivals, sum(waited) AS waiting_hours, max(waited) AS longest_wait_hours
FROM waits
GROUP BY ALL
