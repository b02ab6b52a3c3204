-- uses: clean_reports
WITH sightings AS (
    SELECT mmsi, report_time, max(upper(trim(vessel_name, ' '))) AS name,
        name IS DISTINCT FROM lag(name) OVER (PARTITION BY mmsi ORDER BY report_time) AS renamed
    FROM clean_reports
    WHERE report_time IS NOT NULL AND trim(vessel_name, ' ') <> ''
    GROUP BY mmsi, report_time
), numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY mmsi ORDER BY report_time) AS version_no FROM sightings
)
SELECT mmsi, version_no, name AS vessel_name, min(report_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY mmsi, version_no, name
