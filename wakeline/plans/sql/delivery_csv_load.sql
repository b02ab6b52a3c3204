-- uses: split_lines
WITH headers AS (
    SELECT delivery_id, fields AS header FROM split_lines
    WHERE line_no = 1 AND list_unique(fields) = len(fields)
        AND list_has_all(fields, ['mmsi', 'longitude', 'latitude', 'sog', 'cog', 'heading'])
), named AS (
    SELECT *, list_transform(
        ['mmsi', 'base_date_time', 'longitude', 'latitude', 'sog', 'cog', 'heading', 'vessel_name', 'imo',
         'call_sign', 'vessel_type', 'status', 'length', 'width', 'draft', 'cargo', 'transceiver'],
        lambda name: nullif(fields[list_position(header, name)], '')
    ) AS texts
    FROM split_lines LEFT JOIN headers USING (delivery_id)
    WHERE line_no <> 1
), judged AS (
    SELECT *, try_cast(trunc(try_cast(texts[1] AS DECIMAL(38, 18))) AS BIGINT) AS id,
        CASE
            WHEN header IS NULL THEN 'bad_header'
            WHEN line_text = '' THEN 'blank'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN id + try_cast(texts[3] AS DOUBLE) + try_cast(texts[4] AS DOUBLE) IS NULL THEN 'incomplete'
            ELSE 'loaded'
        END AS outcome,
        CASE WHEN outcome = 'loaded' THEN texts END AS v
    FROM named
)
SELECT delivery_id, line_no, file_path, outcome, CASE WHEN outcome = 'loaded' THEN id END AS mmsi,
    v[2] AS base_date_time, try_cast(v[3] AS DOUBLE) AS longitude, try_cast(v[4] AS DOUBLE) AS latitude,
    try_cast(v[5] AS DOUBLE) AS sog, try_cast(v[6] AS DOUBLE) AS cog, try_cast(v[7] AS DOUBLE) AS heading,
    v[8] AS vessel_name, v[9] AS imo, v[10] AS call_sign, v[11] AS vessel_type, v[12] AS status, v[13] AS length,
    v[14] AS width, v[15] AS draft, v[16] AS cargo, v[17] AS transceiver
FROM judged
