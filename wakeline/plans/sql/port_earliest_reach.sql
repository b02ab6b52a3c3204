-- uses: port_voyages
WITH RECURSIVE chains AS (
    SELECT origin_id, destination_id, arrival, true AS single FROM port_voyages
    UNION
    SELECT c.origin_id, v.destination_id, v.arrival, false
    FROM chains c JOIN port_voyages v ON v.origin_id = c.destination_id AND v.departure >= c.arrival
)
SELECT origin_id, destination_id, min(arrival) AS earliest_arrival,
    coalesce(min(arrival) FILTER (single) = earliest_arrival, false) AS direct
FROM chains
WHERE origin_id <> destination_id
GROUP BY origin_id, destination_id
