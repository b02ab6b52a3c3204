-- uses: log_tokens, decoded_records
WITH repaired AS (
    SELECT topic, "partition", "offset", reason,
        list_transform(
            [coalesce(members['mmsi'], members['MMSI']), members['longitude'], members['latitude'], members['sog'],
             members['cog']],
            lambda token: regexp_replace(nullif(token, 'null'), '^"(-?\d+(\.\d+)?|NaN)"$', '\1')
        ) AS tokens,
        list_transform(tokens, lambda token: try_cast(token AS DOUBLE)) AS numbers,
        regexp_replace(members['base_date_time'], '^"(.{10})[T ](.{8})(\.\d+)?Z?"$', '\1 \2') AS time_text
    FROM decoded_records JOIN log_tokens USING (topic, "partition", "offset")
    WHERE reason IS NOT NULL
)
SELECT try_cast(tokens[1] AS BIGINT) AS mmsi, try_cast(time_text AS TIMESTAMP) AS base_date_time,
    numbers[2] AS longitude, numbers[3] AS latitude, numbers[4] AS sog, numbers[5] AS cog,
    topic, "partition", "offset", reason
FROM repaired
WHERE regexp_full_match(tokens[1], '-?\d+') AND list_count(numbers) = list_count(tokens)
    AND mmsi + longitude + latitude IS NOT NULL AND strftime(base_date_time, '%Y-%m-%d %H:%M:%S') = time_text
