-- uses: typed_reports
WITH checked AS (
    SELECT file_path,
        mmsi IS NULL AS no_mmsi,
        mmsi NOT BETWEEN 200000000 AND 799999999 AS odd_mmsi,
        longitude IS NULL OR latitude IS NULL AS no_position,
        abs(longitude) > 180 OR abs(latitude) > 90 AS position_range,
        longitude = 0 AND latitude = 0 AS zero_position,
        report_time IS NULL AS bad_time,
        NOT contains(file_path, strftime(report_time, '%Y-%m-%d')) AS wrong_day,
        sog < 0 OR sog >= 102.3 AS sog_range,
        cog < 0 OR cog >= 360 AS cog_range,
        heading < 0 OR heading >= 360 AS heading_range
    FROM typed_reports
)
SELECT file_path, rule_name, count(*) AS records, count(*) FILTER (broken) AS violations,
    violations / records AS share
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (file_path))))
GROUP BY file_path, rule_name
