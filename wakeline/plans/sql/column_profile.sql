WITH counted AS (
    SELECT column_name, CASE WHEN trim(raw_text, ' ') <> '' THEN raw_text END AS v, count(*) AS n
    FROM position_reports UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS present,
    count(v) AS distinct_values, min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value, max(n) FILTER (v IS NOT NULL) AS top_count
FROM (DESCRIBE position_reports) LEFT JOIN counted USING (column_name)
GROUP BY column_name
