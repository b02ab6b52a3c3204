-- uses: track_fixes, track_legs
SELECT f.mmsi, fix_time::DATE AS fix_day, count(*) AS fixes, min(fix_time) AS first_time, max(fix_time) AS last_time,
    avg(sog) AS mean_sog, max(sog) AS max_sog, coalesce(sum(distance_km), 0) AS distance_km,
    coalesce(sum(seconds) FILTER (speed_kmh >= 2), 0)::BIGINT AS moving_seconds
FROM track_fixes f LEFT JOIN track_legs l ON l.mmsi = f.mmsi AND end_time = fix_time AND plausible
GROUP BY ALL
