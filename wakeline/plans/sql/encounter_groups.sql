-- uses: vessel_encounters
WITH RECURSIVE links AS (
    SELECT mmsi_a AS mmsi, mmsi_b AS other FROM vessel_encounters UNION SELECT mmsi_b, mmsi_a FROM vessel_encounters
), reach AS (
    SELECT mmsi, other FROM links UNION SELECT r.mmsi, l.other FROM reach r JOIN links l ON l.mmsi = r.other
)
SELECT mmsi, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.mmsi = reach.mmsi) AS partners
FROM reach
GROUP BY mmsi
