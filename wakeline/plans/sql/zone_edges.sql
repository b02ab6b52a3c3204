-- The edges of every usable ring, once for each whole degree of latitude that they touch.
WITH edges AS (
    SELECT zone_id, speed_limit, ring[i].longitude AS x1, ring[i].latitude AS y1,
        ring[i % len(ring) + 1].longitude AS x2, ring[i % len(ring) + 1].latitude AS y2
    FROM (
        SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM sea_zones
        WHERE len(ring) >= 3 AND len(list_filter(ring, lambda p: isfinite(p.longitude + p.latitude))) = len(ring)
    )
)
SELECT *, unnest(generate_series(floor(least(y1, y2))::BIGINT, floor(greatest(y1, y2))::BIGINT)) AS degree FROM edges
