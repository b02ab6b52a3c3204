-- Without value, whose spelling is the JSON writer's.
-- uses: track_fixes
SELECT mmsi, strftime(fix_time, '%Y-%m-%d %H:%M:%S') AS base_date_time, longitude, latitude, sog, cog FROM track_fixes
