-- Every fix with the number of its segment and the length of the leg that leads to it within that segment.
-- uses: track_fixes, track_legs
SELECT f.*, distance_km,
    count(*) FILTER (plausible IS NULL) OVER (PARTITION BY f.mmsi ORDER BY fix_time) AS segment_no
FROM track_fixes f LEFT JOIN track_legs l ON l.mmsi = f.mmsi AND end_time = fix_time AND plausible
