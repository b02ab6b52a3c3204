-- uses: clean_reports
WITH pairs AS (
    SELECT mmsi, coalesce(upper(trim(imo, ' ')), '') AS imo, count(*) AS reports FROM clean_reports GROUP BY 1, 2
), checked AS (
    SELECT *, mmsi BETWEEN 200000000 AND 799999999 AS ship_mmsi,
        CASE
            WHEN imo IN ('', 'IMO0000000') THEN 'absent'
            WHEN NOT regexp_full_match(imo, 'IMO\d{7}') THEN 'bad_format'
            WHEN list_sum([try_cast(imo[3 + i] AS INT) * (8 - i) FOR i IN range(1, 7)]) % 10 <> try_cast(imo[10] AS INT)
                THEN 'bad_check'
            ELSE 'valid'
        END AS imo_status
    FROM pairs
)
SELECT *, CASE WHEN imo_status = 'valid' THEN count(*) OVER (PARTITION BY imo) END AS imo_holders FROM checked
