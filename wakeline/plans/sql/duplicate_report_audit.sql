-- uses: clean_reports
SELECT mmsi, report_time, count(*) AS reports, count(DISTINCT (latitude, longitude)) AS positions,
    count(DISTINCT file_path) AS source_files, CASE WHEN positions > 1 THEN 'conflict' ELSE 'repeat' END AS kind
FROM clean_reports
WHERE report_time IS NOT NULL
GROUP BY mmsi, report_time
HAVING reports > 1
