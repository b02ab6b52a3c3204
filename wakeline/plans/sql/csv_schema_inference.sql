WITH cells AS (
    SELECT file_path, column_name, nullif(trim(raw_text, ' '), '') AS v
    FROM position_reports UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (file_path))))
), types AS (
    SELECT file_path, column_name,
        CASE
            WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')) THEN 'double'
            WHEN count(*) FILTER (strftime(try_cast(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = v) = count(v)
                THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    GROUP BY ALL
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS drifted FROM types
