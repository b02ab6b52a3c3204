-- uses: zone_fixes
WITH marked AS (
    SELECT *, n - lag(n) OVER stay > 1 OR epoch(fix_time - lag(fix_time) OVER stay) > 1800 AS breaks
    FROM zone_fixes
    WINDOW stay AS (PARTITION BY zone_id, mmsi ORDER BY n)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY zone_id, mmsi ORDER BY n) AS run FROM marked
)
SELECT zone_id, mmsi, min(fix_time) AS first_time, max(fix_time) AS last_time, count(*) AS fixes
FROM numbered
GROUP BY zone_id, mmsi, run
