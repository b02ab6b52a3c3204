-- uses: track_fixes
WITH moves AS (
    SELECT mmsi, fix_time, fix_time < '2024-01-04' AS learned, floor(8 * longitude) AS x, floor(8 * latitude) AS y,
        floor(cog / 45) AS sector, least(floor(sog / 6), 3) AS band
    FROM track_fixes
    WHERE sog >= 2 AND cog IS NOT NULL
)
SELECT mmsi, fix_time, count(*) FILTER (learned) OVER (PARTITION BY x, y) AS cell_fixes,
    count(*) FILTER (learned) OVER (PARTITION BY x, y, sector, band) AS pattern_fixes,
    ln((cell_fixes + 32) / (pattern_fixes + 1)) AS score
FROM moves
QUALIFY NOT learned
