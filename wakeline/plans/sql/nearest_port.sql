-- uses: track_fixes, usable_ports
WITH nearest AS (
    SELECT mmsi, fix_time, min({'km': 2 * 6371 * asin(sqrt(
        sin(radians(p.latitude - f.latitude) / 2) ^ 2
        + cos(radians(f.latitude)) * cos(radians(p.latitude))
            * sin(radians(p.longitude - f.longitude) / 2) ^ 2
    )), 'port_id': port_id}) AS best
    FROM track_fixes f LEFT JOIN usable_ports p ON true
    GROUP BY ALL
)
SELECT mmsi, fix_time, best.port_id AS port_id, best.km AS distance_km FROM nearest
