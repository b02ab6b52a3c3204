"""Test secret patterns against Python's re module, and the Markov models on held-out strings. All secrets are fake."""

import base64
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    sha256_hex,
    make_documents_df,
    generate_text,
    read_document_rows,
    write_input_tables,
)
from wakeline.llm import queries
from wakeline.llm.secret_model import generate_labelled_samples, train_secret_model
from wakeline.llm.secret_scan import MIN_LOG_RATIO, find_secrets, redact_secrets

PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
UNLABELED_SECRET = "q7ZrK2xVb9LmW4tYc8NhJ3pD"
FRAGMENTS = [
    "token",
    "API_Key",
    "Secret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "Z9Q8X7W",
    "0a1b2c3d",
    "x",
    "😀é",
    "\n",
    ".",
]
ROWS = [
    (1, '😀 Password = "correct.horse.battery" and AKIAAAAABBBBCCCCDD'),
    (2, "secret=token: 0123456789abcdef0 ſecret=aaaaaaaaaaaa"),
    (3, f"send {UNLABELED_SECRET} to get_default_connection_pool"),
    (4, "0123456789abcdef é " * 20_000),
    *(
        (10 + seed, "".join(random.Random(seed).choices(FRAGMENTS, k=300)))
        for seed in range(80)
    ),
    *EDGE_CASE_ROWS,
]


def pattern_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_labelled_samples(
            make_documents_df(
                spark, [(seed, generate_text(seed, 300)) for seed in range(50)]
            )
        )
    )


def flagged_fraction(spark, model, tokens):
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    return tokens_df.where(model.score(col("token")) >= MIN_LOG_RATIO).count() / len(
        tokens
    )


def test_query_returns_all_pattern_spans(spark, sample, tmp_path):
    rows = [*read_document_rows(sample), *ROWS]
    actual = queries.secret_spans(spark, write_input_tables(tmp_path, rows)).collect()
    expected = [(doc_id, ",".join(pattern_spans(text))) for doc_id, text in rows]
    assert to_multiset(
        (*row[:5], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)))
        for row in actual
    ) == to_multiset(
        (
            doc_id,
            *(spans.count(kind) for kind, *_ in PATTERNS),
            sha256_hex(spans),
            spans,
        )
        for doc_id, spans in expected
    )
    assert (3, "random:5:29") in {(row.doc_id, row.spans) for row in actual}


def test_model_does_not_flag_prose(spark, sample):
    assert (
        queries.secret_spans(spark, sample).where("spans LIKE '%random%'").count() == 0
    )


def test_detects_held_out_keys(spark, model):
    rng = random.Random(2)
    keys = [rng.randbytes(rng.randint(18, 36)) for _ in range(300)]
    for encode in (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ):
        assert (
            flagged_fraction(spark, model, [encode(key).decode() for key in keys])
            > 0.97
        )
    assert (
        flagged_fraction(spark, model, [str(uuid.UUID(bytes=key[:16])) for key in keys])
        > 0.9
    )


def test_low_false_positive_rate_on_held_out_identifiers(spark, model):
    names = {
        name
        for obj in (F, spark, spark.range(1), spark.sparkContext, pytest, re)
        for name in dir(obj)
    }
    config_keys = spark.sql("SET -v").select("key").collect()
    names |= {
        part
        for (key,) in config_keys
        for part in (key.split(".")[-1], key.upper().replace(".", "_"))
    }
    identifiers = [name for name in names if len(name) >= 16]
    assert len(identifiers) > 300
    assert flagged_fraction(spark, model, identifiers) < 0.01


def test_redaction_merges_overlapping_spans(spark, model):
    expected = {
        1: '😀 [SECRET]" and [SECRET]',
        3: "send [SECRET] to get_default_connection_pool",
    }
    expected |= {4: "[SECRET] é " * 20_000, 5: "[SECRET]"}
    docs = make_documents_df(
        spark,
        [
            ROWS[0],
            ROWS[2],
            ROWS[3],
            (5, "token=0123456789abcdef0123.x"),
            *EDGE_CASE_ROWS,
        ],
    )
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [*expected.items(), *EDGE_CASE_ROWS]
    )


def test_no_pattern_matches_remain_after_redaction(spark, model):
    redacted_df = spark.createDataFrame(
        redact_secrets(make_documents_df(spark, ROWS), model).toArrow()
    )
    assert (
        find_secrets(redacted_df, model)
        .where("exists(spans, span -> span.kind != 'random')")
        .count()
        == 0
    )


def test_null_and_empty_samples_yield_zero_log_ratios(spark):
    samples = spark.createDataFrame(
        [(None, True), ("abc", None), ("", False)], "sample string, is_random boolean"
    )
    assert set(train_secret_model(samples).log_ratios) == {0}


def test_scan_of_empty_table_has_no_python_udf_or_shuffle(spark, tmp_path):
    result_df = queries.secret_spans(spark, write_input_tables(tmp_path, []))
    assert result_df.count() == 0
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
