WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS wording, count(*) OVER ahead AS width
    FROM (SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), kept_words AS (
    SELECT row_no, place, word
    FROM (SELECT *, (width = 50 AND doc_id > min(doc_id) OVER (PARTITION BY wording)) IS TRUE AS repeats FROM windows)
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
