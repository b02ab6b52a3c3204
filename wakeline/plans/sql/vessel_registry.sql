-- uses: clean_reports
WITH known AS (
    SELECT mmsi, coalesce(report_time, '-infinity') AS seen,
        nullif(upper(trim(COLUMNS(['vessel_name', 'imo', 'call_sign']), ' ')), ''),
        nullif(try_cast(regexp_extract(COLUMNS(['vessel_type', 'length']), '^ *(\d{1,4}) *$', 1) AS INT), 0)
    FROM clean_reports
), latest AS (
    SELECT mmsi,
        any_value(vessel_name ORDER BY seen DESC, vessel_name DESC) AS vessel_name,
        any_value(imo ORDER BY seen DESC, imo DESC) AS imo,
        any_value(call_sign ORDER BY seen DESC, call_sign DESC) AS call_sign,
        any_value(vessel_type ORDER BY seen DESC, vessel_type DESC) AS vessel_type,
        any_value(length ORDER BY seen DESC, length DESC) AS length,
        count(*) AS reports
    FROM known
    GROUP BY mmsi
)
SELECT * EXCLUDE (reports),
    CASE
        WHEN vessel_type IS NULL THEN 'unknown'
        WHEN vessel_type = 30 THEN 'fishing'
        WHEN vessel_type IN (31, 32, 52) THEN 'tug'
        WHEN vessel_type IN (36, 37) THEN 'pleasure'
        WHEN vessel_type BETWEEN 60 AND 69 THEN 'passenger'
        WHEN vessel_type BETWEEN 70 AND 79 THEN 'cargo'
        WHEN vessel_type BETWEEN 80 AND 89 THEN 'tanker'
        ELSE 'other'
    END AS vessel_class,
    reports
FROM latest
