-- Every archive row with its six numbers converted and its time read, or null where that fails.
WITH numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(mmsi, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trunc(try_cast(mmsi AS DECIMAL(38, 18))) AS BIGINT) END AS id
    FROM position_reports
)
SELECT id AS mmsi, nullif(base_date_time, '') AS base_date_time,
    try_cast(COLUMNS(['longitude', 'latitude', 'sog', 'cog', 'heading']) AS DOUBLE),
    nullif(COLUMNS([
        'vessel_name', 'imo', 'call_sign', 'vessel_type', 'status', 'length', 'width', 'draft', 'cargo',
        'transceiver'
    ]), ''),
    file_path,
    CASE WHEN strftime(try_cast(base_date_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = base_date_time
        THEN try_cast(base_date_time AS TIMESTAMP) END AS report_time
FROM numbers
