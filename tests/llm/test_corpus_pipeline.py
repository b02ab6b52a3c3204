"""End-to-end pipeline tests with injected bad documents, plus per-stage edge cases. The credential is fake."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    write_input_tables,
)

# Expected output row count of each stage when run on EDGE_CASE_ROWS.
EXPECTED_STAGE_COUNTS = dict(zip((name for name, _ in STAGES), (8, 8, 14, 14, 14)))


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(seed, generate_text(seed, 150 + seed)) for seed in range(120)]
    benchmark_text = generate_text(500, 40)
    dirty_rows = [
        (200, "too short"),
        (201, " ".join(f"zq{i}" for i in range(300))),
        (202, clean_rows[3][1]),
        (203, clean_rows[4][1].replace(" ", "\n")),
        (204, f"{generate_text(204, 100)} {benchmark_text}"),
        (205, f"{generate_text(205, 150)} api_key=made-up-0123456789"),
    ]
    actual_df = run(
        spark,
        write_input_tables(tmp_path, [*clean_rows, *dirty_rows], [(1, benchmark_text)]),
    )
    assert to_multiset(actual_df.select("doc_id", "text")) == to_multiset(
        [*clean_rows, (205, f"{generate_text(205, 150)} [SECRET]")]
    )
    assert actual_df.filter("n_tokens = 0 OR n_tokens != size(token_ids)").count() == 0


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(null_columns)
    actual_df = stage(
        spark,
        docs,
        write_input_tables(tmp_path, [], [(None, None), (1, "no such words")]),
    )
    assert len(actual_df.collect()) == EXPECTED_STAGE_COUNTS[name]
    assert actual_df.dtypes == docs.dtypes or stage is STAGES[-1][1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_input_tables(tmp_path, [])).count() == 0
