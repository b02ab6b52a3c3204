-- uses: track_fixes
WITH counts AS (
    SELECT floor(longitude / 5)::INT AS cell_x, floor(latitude / 5)::INT AS cell_y, fix_time::DATE AS day, count(*) AS n
    FROM track_fixes
    GROUP BY ALL
), days AS (
    SELECT DISTINCT cell_x, cell_y, day + ahead::INT AS fix_day FROM counts, range(6) steps(ahead)
)
SELECT d.cell_x, d.cell_y, fix_day, coalesce(max(n) FILTER (back = 0), 0) AS fixes,
    (median(coalesce(n, 0)) FILTER (back > 0))::BIGINT AS baseline
FROM (FROM days, range(6) steps(back)) d
    LEFT JOIN counts c ON c.cell_x = d.cell_x AND c.cell_y = d.cell_y AND day = fix_day - back::INT
WHERE fix_day <= (SELECT max(day) FROM counts)
GROUP BY ALL
HAVING baseline >= 20 AND fixes * 4 < baseline
