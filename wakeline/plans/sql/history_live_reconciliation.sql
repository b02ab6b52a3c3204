-- uses: track_fixes, stream_live_fixes
WITH paired AS (
    SELECT fix_time::DATE AS fix_day, mmsi, h.mmsi IS NOT NULL AS in_history, l.mmsi IS NOT NULL AS in_live,
        2 * 6371 * asin(sqrt(
            sin(radians(l.latitude - h.latitude) / 2) ^ 2
            + cos(radians(h.latitude)) * cos(radians(l.latitude))
                * sin(radians(l.longitude - h.longitude) / 2) ^ 2
        )) AS km
    FROM track_fixes h FULL JOIN stream_live_fixes l USING (mmsi, fix_time)
)
SELECT fix_day, mmsi, count(*) FILTER (in_history AND in_live) AS matched,
    count(*) FILTER (NOT in_live) AS history_only, count(*) FILTER (NOT in_history) AS live_only,
    count(*) FILTER (km > 0.01) AS moved, max(km) AS max_shift_km
FROM paired
WHERE fix_day IN (SELECT fix_day FROM paired GROUP BY fix_day HAVING bool_or(in_history) AND bool_or(in_live))
GROUP BY ALL
