-- uses: zone_fixes
SELECT zone_id, mmsi, count(*) AS fixes, count(*) FILTER (sog > speed_limit) AS speeding_fixes, max(sog) AS max_sog,
    min(fix_time) FILTER (sog > speed_limit) AS first_breach, (fixes - speeding_fixes) / fixes AS compliance
FROM zone_fixes
WHERE sog IS NOT NULL AND speed_limit IS NOT NULL
GROUP BY zone_id, mmsi
