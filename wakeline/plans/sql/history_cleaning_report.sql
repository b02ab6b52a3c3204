-- uses: typed_reports
SELECT coalesce(file_path, 'ALL') AS file_path, count(*) AS input_records,
    count(mmsi + longitude + latitude) AS clean_records, input_records - clean_records AS removed_records
FROM typed_reports
GROUP BY ROLLUP (file_path)
