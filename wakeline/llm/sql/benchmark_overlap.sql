WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (
        SELECT row_no, is_item, id, width, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    )
), windows AS MATERIALIZED (
    SELECT DISTINCT id::VARCHAR AS item, width, words FROM ahead WHERE is_item AND len(words) = width
), hit_words AS (
    SELECT row_no, item, unnest(range(place, place + width)) AS word
    FROM (
        SELECT row_no, place, words[1:widths.width] AS words
        FROM ahead, (SELECT DISTINCT width FROM windows) AS widths WHERE NOT is_item
    ) JOIN windows USING (words)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, id AS doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hit_words USING (row_no)
GROUP BY row_no, doc_id, n_words
