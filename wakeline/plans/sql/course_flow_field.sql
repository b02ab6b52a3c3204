-- uses: track_fixes
WITH cells AS (
    SELECT floor(8 * longitude)::INT AS cell_x, floor(8 * latitude)::INT AS cell_y, count(*) AS fixes,
        avg(sog) AS mean_sog, histogram(floor(cog / 45)::BIGINT) AS rose,
        sqrt(avg(sin(radians(cog))) ^ 2 + avg(cos(radians(cog))) ^ 2) AS resultant
    FROM track_fixes
    WHERE sog >= 2 AND cog IS NOT NULL
    GROUP BY ALL
)
SELECT cell_x, cell_y, fixes, mean_sog, [coalesce(rose[sector], 0)::BIGINT FOR sector IN range(8)] AS sector_fixes,
    list_position(sector_fixes, list_max(sector_fixes)) - 1 AS main_sector,
    CASE WHEN resultant < 0.000001 THEN 0 ELSE resultant END AS steadiness
FROM cells
