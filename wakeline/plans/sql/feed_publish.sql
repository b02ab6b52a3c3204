-- Without value, whose spelling is the JSON writer's.
-- uses: triaged_messages
SELECT CASE WHEN json_type(body, '$.UserID') LIKE '%BIGINT' THEN try_cast(body ->> '$.UserID' AS BIGINT) END AS mmsi,
    strftime(received_at, '%Y-%m-%d %H:%M:%S') AS base_date_time,
    try_cast((body -> '$.Longitude')::VARCHAR AS DOUBLE) AS longitude,
    try_cast((body -> '$.Latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((body -> '$.Sog')::VARCHAR AS DOUBLE) AS sog,
    try_cast((body -> '$.Cog')::VARCHAR AS DOUBLE) AS cog
FROM triaged_messages
WHERE outcome = 'published'
