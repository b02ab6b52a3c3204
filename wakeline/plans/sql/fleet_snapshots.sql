-- uses: track_fixes
SELECT date_trunc('hour', fix_time) + to_hours(ahead) AS snapshot_time, mmsi, fix_time, longitude, latitude, sog, cog,
    epoch(snapshot_time - fix_time)::BIGINT AS age_seconds
FROM track_fixes, range(7) steps(ahead)
WHERE age_seconds BETWEEN 0 AND 21599
QUALIFY age_seconds = min(age_seconds) OVER (PARTITION BY snapshot_time, mmsi)
