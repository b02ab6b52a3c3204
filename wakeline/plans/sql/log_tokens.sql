-- Every log record with the members of its leading JSON object as raw JSON text; the last of a repeated key counts.
WITH texts AS (
    SELECT topic, partition_no AS "partition", offset_no AS "offset",
        make_timestamp(epoch_us(logged_at)) AS logged_at,
        coalesce(try(decode(payload)), replace(decode(payload, 'replace'), '?', chr(65533))) AS raw_value,
        string_split(raw_value, '}') AS parts
    FROM event_log
), objects AS (
    SELECT *, list_filter(
        list_transform(range(1, len(parts)), lambda n: array_to_string(parts[:n], '}') || '}'),
        lambda prefix: json_valid(prefix)
    )[1] AS body
    FROM texts
)
SELECT topic, "partition", "offset", logged_at, raw_value,
    CASE WHEN body IS NOT NULL THEN coalesce((
        SELECT map(list(key), list(token))
        FROM (SELECT key, arg_max(value::VARCHAR, id) AS token FROM json_each(body) GROUP BY key)
    ), map()) END AS members
FROM objects
