-- uses: clean_reports, delivery_csv_load
WITH earlier AS (
    SELECT file_path, count(*) AS records_before FROM clean_reports GROUP BY ALL
), later AS (
    SELECT file_path, count(*) AS records, count(DISTINCT mmsi) AS vessels
    FROM (
        SELECT file_path, mmsi FROM clean_reports WHERE NOT starts_with(file_path, 'raw/2024/')
        UNION ALL
        SELECT file_path, mmsi FROM delivery_csv_load WHERE outcome = 'loaded' AND starts_with(file_path, 'raw/2024/')
    )
    GROUP BY ALL
)
SELECT file_path,
    CASE
        WHEN NOT starts_with(file_path, 'raw/2024/') THEN 'untouched'
        WHEN records > 0 THEN 'rebuilt'
        ELSE 'removed'
    END AS action,
    coalesce(records_before, 0) AS records_before, coalesce(records, 0) AS records, coalesce(vessels, 0) AS vessels
FROM earlier FULL JOIN later USING (file_path)
