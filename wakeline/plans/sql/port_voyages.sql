-- uses: port_calls, track_legs
WITH moves AS (
    SELECT mmsi, departure, lead(arrival) OVER calls AS next_arrival, port_id AS origin_id,
        lead(port_id) OVER calls AS destination_id
    FROM port_calls
    WINDOW calls AS (PARTITION BY mmsi ORDER BY arrival)
    QUALIFY origin_id <> destination_id
)
SELECT mmsi, departure, next_arrival AS arrival, origin_id, destination_id,
    epoch(next_arrival - departure) / 3600 AS hours,
    coalesce(sum(distance_km) FILTER (plausible), 0) AS distance_km, bool_and(plausible) AS complete
FROM moves JOIN track_legs USING (mmsi)
WHERE start_time >= departure AND end_time <= next_arrival
GROUP BY ALL
