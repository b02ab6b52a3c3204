-- uses: clean_reports, delivery_csv_load
WITH kept AS (
    SELECT file_path, count(*) AS records, count(DISTINCT mmsi) AS vessels FROM clean_reports GROUP BY ALL
), sent AS (
    SELECT file_path, count(*) AS records, count(DISTINCT mmsi) AS vessels
    FROM delivery_csv_load WHERE outcome = 'loaded' GROUP BY ALL
), policies(policy, verdict) AS (VALUES ('skip', 'skipped'), ('refuse', 'refused'), ('replace', 'replaced'))
SELECT policy, file_path,
    CASE WHEN sent.records IS NULL THEN 'untouched' WHEN kept.records IS NULL THEN 'added' ELSE verdict END AS action,
    CASE WHEN action IN ('added', 'replaced') THEN sent.records ELSE kept.records END AS records,
    CASE WHEN action IN ('added', 'replaced') THEN sent.vessels ELSE kept.vessels END AS vessels
FROM kept FULL JOIN sent USING (file_path), policies
