-- uses: track_resample, usable_ports
WITH at_sea AS (
    SELECT * FROM track_resample ANTI JOIN (
        SELECT mmsi, grid_time FROM track_resample s JOIN usable_ports p
            ON s.latitude BETWEEN p.latitude - radius_km / 111 AND p.latitude + radius_km / 111
        WHERE 2 * 6371 * asin(sqrt(
            sin(radians(p.latitude - s.latitude) / 2) ^ 2
            + cos(radians(s.latitude)) * cos(radians(p.latitude))
                * sin(radians(p.longitude - s.longitude) / 2) ^ 2
        )) <= radius_km
    ) USING (mmsi, grid_time)
), together AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, grid_time, a.longitude, a.latitude,
        2 * 6371 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        )) AS km,
        epoch(grid_time) / 600 - row_number() OVER (PARTITION BY a.mmsi, b.mmsi ORDER BY grid_time) AS run
    FROM at_sea a JOIN at_sea b USING (grid_time)
    WHERE a.mmsi < b.mmsi AND km <= 0.5
), started AS (
    SELECT *, first(struct_pack(longitude, latitude)) OVER (PARTITION BY mmsi_a, mmsi_b, run ORDER BY grid_time) AS s
    FROM together
)
SELECT mmsi_a, mmsi_b, min(grid_time) AS start_time, max(grid_time) AS end_time, min(km) AS min_distance_km,
    CASE WHEN max(2 * 6371 * asin(sqrt(
        sin(radians(latitude - s.latitude) / 2) ^ 2
        + cos(radians(s.latitude)) * cos(radians(latitude))
            * sin(radians(longitude - s.longitude) / 2) ^ 2
    ))) <= 2 THEN 'rendezvous' ELSE 'convoy' END AS kind
FROM started
GROUP BY mmsi_a, mmsi_b, run
HAVING epoch(end_time - start_time) >= 7200
