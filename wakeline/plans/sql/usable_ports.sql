-- The ports with a position on the globe. Where radius_km is null, nothing is in the port.
SELECT port_id, longitude, latitude, CASE WHEN NOT isnan(radius_km) THEN radius_km END AS radius_km
FROM ports
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
