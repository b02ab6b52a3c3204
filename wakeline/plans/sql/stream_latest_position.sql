-- uses: stream_live_fixes
SELECT * EXCLUDE (logged_at), min(fix_time) OVER (PARTITION BY mmsi) AS first_time
FROM stream_live_fixes
QUALIFY fix_time = max(fix_time) OVER (PARTITION BY mmsi)
