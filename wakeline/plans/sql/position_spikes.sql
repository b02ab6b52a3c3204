-- uses: track_legs
SELECT i.mmsi, i.end_time AS fix_time, i.end_longitude AS longitude, i.end_latitude AS latitude,
    i.speed_kmh AS speed_in_kmh, o.speed_kmh AS speed_out_kmh
FROM track_legs i JOIN track_legs o ON i.mmsi = o.mmsi AND i.end_time = o.start_time
WHERE i.speed_kmh > 100 AND o.speed_kmh > 100
    AND 2 * 6371 * asin(sqrt(
        sin(radians(o.end_latitude - i.start_latitude) / 2) ^ 2
        + cos(radians(i.start_latitude)) * cos(radians(o.end_latitude))
            * sin(radians(o.end_longitude - i.start_longitude) / 2) ^ 2
    )) * 3600 / (i.seconds + o.seconds) <= 100
