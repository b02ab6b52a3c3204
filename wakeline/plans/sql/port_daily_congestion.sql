-- uses: port_calls
WITH stays AS (
    SELECT *, greatest(arrival, midnight) AS since, least(departure, midnight + INTERVAL 1 DAY) AS till
    FROM (SELECT *, unnest(generate_series(arrival::DATE, departure::DATE, INTERVAL 1 DAY)) AS midnight FROM port_calls)
)
SELECT port_id, midnight::DATE AS port_day, count(*) FILTER (arrival::DATE = midnight) AS arrivals,
    count(*) FILTER (departure::DATE = midnight) AS departures, count(DISTINCT mmsi) AS vessels,
    sum(epoch(till - since)) / 3600 AS vessel_hours,
    max((SELECT count(*) FROM port_calls c WHERE c.port_id = s.port_id AND s.since BETWEEN c.arrival AND c.departure))
        AS peak_vessels
FROM stays s
GROUP BY port_id, midnight
