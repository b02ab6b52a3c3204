"""Operators that prepare text for training language models: filtering, deduplication, scanning and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, and invalid UTF-8 as U+FFFD. Texts are never truncated.
- Reports have one row per input row, preserving null ids, duplicate ids and duplicate rows.
- Reports ignore extra columns, regardless of name. Filters return exactly their input columns.
- Empty input produces an empty result.
"""
