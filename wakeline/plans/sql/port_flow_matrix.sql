-- uses: port_voyages
SELECT origin_id, destination_id, count(*) AS voyages, count(DISTINCT mmsi) AS vessels,
    voyages / sum(voyages) OVER (PARTITION BY origin_id) AS share, median(hours) FILTER (complete) AS median_hours
FROM port_voyages
GROUP BY origin_id, destination_id
