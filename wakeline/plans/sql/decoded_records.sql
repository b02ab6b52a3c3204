-- Every log record with its typed fields and the first reason, if any, why it is no valid event.
-- uses: log_tokens
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(members['mmsi'], '-?\d+') THEN try_cast(members['mmsi'] AS BIGINT) END AS mmsi,
        try_cast(members['base_date_time'][2:-2] AS TIMESTAMP) AS read_time,
        list_transform(['longitude', 'latitude', 'sog', 'cog'], lambda name: nullif(members[name], 'null')) AS tokens,
        list_transform(tokens, lambda token: try_cast(replace(token, '"NaN"', 'NaN') AS DOUBLE)) AS numbers
    FROM log_tokens
)
SELECT mmsi,
    CASE WHEN strftime(read_time, '"%Y-%m-%d %H:%M:%S"') = members['base_date_time']
        THEN read_time END AS base_date_time,
    numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS sog, numbers[4] AS cog,
    topic, "partition", "offset", logged_at, raw_value,
    CASE
        WHEN regexp_full_match(coalesce(raw_value, ''), '[ \t\r\n]*') THEN 'empty_payload'
        WHEN members IS NULL OR list_count(numbers) < list_count(tokens)
            OR (mmsi IS NULL AND members['mmsi'] <> 'null') THEN 'malformed_json'
        WHEN mmsi + longitude + latitude IS NULL THEN 'missing_required'
        WHEN base_date_time IS NULL THEN 'bad_timestamp'
    END AS reason
FROM typed
