-- uses: clean_reports
WITH aged AS (
    SELECT *, try_cast(regexp_extract(file_path, '(?:^|/)ais-([\d-]+)\.csv(\.zst)?$', 1) AS DATE)
        - report_time::DATE AS days_early
    FROM clean_reports
)
SELECT mmsi, report_time, report_time + to_days(days_early // 7168 * 7168) AS repaired_time,
    (days_early // 7168)::INTEGER AS rollovers, longitude, latitude, file_path
FROM aged
WHERE days_early >= 7168 AND days_early % 7168 <= 7
