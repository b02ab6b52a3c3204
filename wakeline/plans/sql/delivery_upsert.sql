-- uses: track_fixes, delivery_csv_load
WITH updates AS (
    SELECT mmsi, try_cast(base_date_time AS TIMESTAMP) AS fix_time,
        {'longitude': longitude, 'latitude': latitude,
         'sog': CASE WHEN sog >= 0 AND sog < 102.3 THEN sog END,
         'cog': CASE WHEN cog >= 0 AND cog < 360 THEN cog END,
         'heading': CASE WHEN heading >= 0 AND heading < 360 THEN heading END} AS sent
    FROM delivery_csv_load
    WHERE strftime(fix_time, '%Y-%m-%d %H:%M:%S') = base_date_time AND abs(longitude) <= 180 AND abs(latitude) <= 90
    QUALIFY row_number() OVER (PARTITION BY mmsi, fix_time ORDER BY delivery_id DESC, line_no DESC) = 1
), earlier AS (
    SELECT mmsi, fix_time, struct_pack(longitude, latitude, sog, cog, heading) AS kept FROM track_fixes
)
SELECT mmsi, fix_time, unnest(coalesce(sent, kept)),
    CASE
        WHEN kept IS NULL THEN 'inserted'
        WHEN sent IS NOT NULL AND sent IS DISTINCT FROM kept THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM earlier FULL JOIN updates USING (mmsi, fix_time)
