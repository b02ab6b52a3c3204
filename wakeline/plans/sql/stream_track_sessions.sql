-- uses: stream_live_fixes
WITH marked AS (
    SELECT *, epoch(fix_time - lag(fix_time) OVER (PARTITION BY mmsi ORDER BY fix_time)) > 1800 AS breaks
    FROM stream_live_fixes
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY mmsi ORDER BY fix_time) AS run FROM marked
)
SELECT mmsi, min(fix_time) AS start_time, max(fix_time) AS end_time, count(*) AS fixes, max(sog) AS max_sog
FROM numbered
GROUP BY mmsi, run
