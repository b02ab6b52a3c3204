-- uses: track_fixes, stream_live_fixes
SELECT h.*, CASE WHEN l.mmsi IS NULL THEN 'history' ELSE 'both' END AS source
FROM track_fixes h LEFT JOIN stream_live_fixes l USING (mmsi, fix_time)
UNION ALL
SELECT * EXCLUDE (logged_at), NULL, 'live' FROM stream_live_fixes ANTI JOIN track_fixes USING (mmsi, fix_time)
