-- uses: delivery_csv_load
WITH loaded AS (
    SELECT d.* EXCLUDE (outcome), line.fields, head.fields AS header
    FROM delivery_csv_load d
    JOIN split_lines line ON line.delivery_id = d.delivery_id AND line.line_no = d.line_no
    JOIN split_lines head ON head.delivery_id = d.delivery_id AND head.line_no = 1
    WHERE outcome = 'loaded'
), extras AS (
    SELECT coalesce(list(DISTINCT name ORDER BY name), []) AS extra_names
    FROM (SELECT unnest(header) AS name FROM loaded)
    WHERE name NOT IN ('', 'mmsi', 'base_date_time', 'longitude', 'latitude', 'sog', 'cog', 'heading', 'vessel_name',
        'imo', 'call_sign', 'vessel_type', 'status', 'length', 'width', 'draft', 'cargo', 'transceiver')
)
SELECT * EXCLUDE (fields, header),
    list_transform(extra_names, lambda name: nullif(fields[list_position(header, name)], '')) AS extra_values
FROM loaded, extras
