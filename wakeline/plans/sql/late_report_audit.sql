-- uses: clean_reports
SELECT file_path, report_time::DATE AS report_day,
    (try_cast(regexp_extract(file_path, 'ais-([\d-]+)\.csv', 1) AS DATE) - report_day)::INTEGER AS days_late,
    count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM clean_reports
WHERE report_time IS NOT NULL
GROUP BY ALL
