SELECT delivery_id, line_no, file_path, line_text,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields
FROM delivery_lines
