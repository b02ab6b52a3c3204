-- uses: track_fixes, vessel_registry
WITH described AS (
    SELECT mmsi, sog, strftime(fix_time, '%Y-%m-%d') AS day, vessel_class AS class,
        CASE WHEN length IS NULL THEN 'unknown' WHEN length < 25 THEN 'small' WHEN length < 100 THEN 'medium'
            ELSE 'large' END AS band
    FROM track_fixes JOIN vessel_registry USING (mmsi)
)
SELECT coalesce(day, 'ALL') AS fix_day, coalesce(class, 'ALL') AS vessel_class, coalesce(band, 'ALL') AS size_band,
    count(*) AS fixes, count(DISTINCT mmsi) AS vessels, avg(sog) AS mean_sog
FROM described
GROUP BY CUBE (day, class, band)
HAVING fixes > 0
