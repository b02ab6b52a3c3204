-- uses: clean_reports
SELECT mmsi, report_time::DATE AS report_day, count(*) AS reports,
    count(*) FILTER (status <> '0' AND sog >= 2) AS moving_at_rest,
    count(*) FILTER (status = '0' AND sog < 0.5) AS still_under_way,
    count(DISTINCT status) = 1 AND min(sog) < 0.5 AND max(sog) >= 2 AS stuck
FROM clean_reports
WHERE report_time IS NOT NULL AND status IN ('0', '1', '5') AND sog >= 0 AND sog < 102.3
GROUP BY ALL
HAVING moving_at_rest + still_under_way > 0
