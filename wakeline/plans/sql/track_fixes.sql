-- uses: clean_reports
WITH usable AS (
    SELECT mmsi, report_time AS fix_time, longitude, latitude,
        CASE WHEN sog >= 0 AND sog < 102.3 THEN sog END AS sog,
        CASE WHEN cog >= 0 AND cog < 360 THEN cog END AS cog,
        CASE WHEN heading >= 0 AND heading < 360 THEN heading END AS heading
    FROM clean_reports
    WHERE report_time IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
)
SELECT * FROM usable
QUALIFY row_number() OVER (
    PARTITION BY mmsi, fix_time ORDER BY latitude, longitude, sog NULLS LAST, cog NULLS LAST, heading NULLS LAST
) = 1
