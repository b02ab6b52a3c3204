-- uses: decoded_records
SELECT mmsi, base_date_time AS fix_time, longitude, latitude,
    CASE WHEN sog >= 0 AND sog < 102.3 THEN sog END AS sog, CASE WHEN cog >= 0 AND cog < 360 THEN cog END AS cog,
    logged_at
FROM decoded_records
WHERE reason IS NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
QUALIFY row_number() OVER (PARTITION BY mmsi, fix_time ORDER BY logged_at, topic, "partition", "offset") = 1
