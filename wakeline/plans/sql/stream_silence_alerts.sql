-- uses: stream_live_fixes
SELECT mmsi, fix_time AS silent_from, lead(fix_time) OVER (PARTITION BY mmsi ORDER BY fix_time) AS resumed_at,
    longitude, latitude
FROM stream_live_fixes
QUALIFY sog >= 1
    AND coalesce(epoch_us(resumed_at), (SELECT epoch_us(max(logged_at)) FROM event_log)) - epoch_us(fix_time) > 3600e6
