-- uses: clean_reports, zone_fixes, track_legs
SELECT zone_id, f.mmsi, fix_time::DATE AS fix_day, count(*) AS fixes,
    min(fix_time) AS first_time, max(fix_time) AS last_time, coalesce(sum(seconds), 0) / 3600 AS fishing_hours
FROM zone_fixes f LEFT JOIN track_legs l ON l.mmsi = f.mmsi AND end_time = fix_time AND plausible
WHERE zone_id IN (SELECT zone_id FROM sea_zones WHERE zone_kind = 'protected')
    AND EXISTS (FROM clean_reports r WHERE r.mmsi = f.mmsi AND report_time = fix_time AND status = '7')
GROUP BY ALL
