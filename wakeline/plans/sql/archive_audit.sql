WITH wanted AS (
    SELECT strftime(day, 'raw/%Y/ais-%Y-%m-%d.csv.zst') AS file_path
    FROM generate_series(DATE '2023-01-01', DATE '2024-01-07', INTERVAL 1 DAY) days(day)
)
SELECT file_path, wanted.file_path IS NOT NULL AS expected,
    CASE
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN size_bytes = 0 THEN 'empty'
        WHEN NOT ends_with(file_path, '.csv.zst') THEN 'bad_format'
        ELSE 'ok'
    END AS status,
    size_bytes, round_even(size_bytes * 100 / 1048576, 0) / 100 AS size_mib
FROM wanted FULL JOIN archive_files USING (file_path)
