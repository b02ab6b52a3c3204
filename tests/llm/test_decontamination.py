"""Test suffix array matching against a brute-force comparison of all word offsets."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    write_input_tables,
)
from tests.support.compare import assert_matches_sql
from wakeline.llm import decontamination, queries
from wakeline.llm.kernels.suffix_arrays import build_suffix_array

QUESTION = generate_text(20, 30)
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Short ITEM, here"),
    (3, None),
    (4, "?!"),
    (5, "echo " * 20),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 40)} {QUESTION.upper().replace(' ', ', ')} {generate_text(2, 40)}",
    ),
    (2, " ".join(QUESTION.split()[3:15])),
    (3, " ".join(QUESTION.split()[3:16]) + " filler" * 247),
    (4, " ".join(QUESTION.split()[3:16]) + " filler" * 248),
    (5, "short item"),
    (6, "here a short item here, and a SHORT-item-here"),
    (7, "echo " * 500),
    *EDGE_CASE_ROWS,
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_matches(rows, items):
    """Yield (item ID, item offset, match length, doc ID, doc offset, is left-maximal, item length) per offset pair."""
    tokenized = [
        [(key, re.findall(r"\w+", text or "")) for key, text in table]
        for table in (items, rows)
    ]
    for item_id, item in tokenized[0]:
        for doc_id, doc in tokenized[1]:
            for item_offset, doc_offset in (
                (i, j) for i in range(len(item)) for j in range(len(doc))
            ):
                is_equal = [
                    left == right
                    for left, right in zip(item[item_offset:], doc[doc_offset:])
                ] + [False]
                is_left_maximal = not (
                    item_offset
                    and doc_offset
                    and item[item_offset - 1] == doc[doc_offset - 1]
                )
                yield item_id, item_offset, is_equal.index(
                    False
                ), doc_id, doc_offset, is_left_maximal, len(item)


@pytest.fixture
def dense(monkeypatch):
    """Return documents and items over a two-word vocabulary, forcing many shards and several benchmark blocks."""
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 80)
    rng = random.Random(3)
    rows, items = (
        [(n, " ".join(rng.choices("ab", k=rng.randrange(size)))) for n in range(size)]
        for size in (30, 14)
    )
    return rows, [*items, (99, "a unknown b")]


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_finds_all_maximal_matches(spark, dense):
    rows, items = dense
    expected = [
        match[:5]
        for match in brute_force_matches(rows, items)
        if match[5] and match[2] >= min(5, match[6])
    ]
    assert to_multiset(
        decontamination.find_verbatim_matches(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), 5
        )
    ) == to_multiset(expected)


def test_finds_longest_match_for_each_benchmark_suffix(spark, dense):
    rows, items = dense
    matches = {match[:5] for match in brute_force_matches(rows, items) if match[2]}
    max_lengths = {
        (item_id, offset): length for item_id, offset, length, *_ in sorted(matches)
    }
    actual = to_multiset(
        decontamination.find_longest_matches(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    assert set(actual) <= matches
    assert to_multiset(match[:3] for match in actual) == to_multiset(
        (*suffix, length) for suffix, length in max_lengths.items()
    )


def test_query_matches_reference_sql(spark, sample, tmp_path):
    for input_dir in (
        sample,
        write_input_tables(tmp_path, ROWS, [*ITEMS, (None, generate_text(906, 70))]),
    ):
        assert_matches_sql(
            queries.benchmark_overlap(spark, input_dir),
            input_dir,
            queries.get_reference_sql("benchmark_overlap"),
        )


def test_removes_contaminated_documents_and_preserves_others(spark, nothing_is_small):
    docs = make_documents_df(spark, ROWS)
    clean_df = decontamination.remove_contaminated(
        docs, make_benchmark_df(spark, ITEMS)
    )
    assert to_multiset(clean_df) == to_multiset(
        row for row in docs.collect() if row.doc_id not in (1, 3, 6, 7)
    )


@pytest.mark.parametrize(
    "operator", [decontamination.contamination, decontamination.remove_contaminated]
)
def test_physical_plan_has_no_regex(spark, operator):
    result_df = operator(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, ITEMS)
    )
    assert "regexp" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_invalid_utf8_bytes_count_as_letters_in_word_counts_and_filtering(spark):
    # Synthetic invalid UTF-8. The benchmark item covers 5% of the first text and less than 5% of the second.
    rows = [
        (n_words, b"Short item here" + b",a\xffb" * (n_words - 4) + b" \xc3")
        for n_words in (60, 61)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    result_df = decontamination.contamination(docs, make_benchmark_df(spark, ITEMS))
    assert to_multiset(result_df) == to_multiset(
        [(60, 60, 3, 3, [2], True), (61, 61, 3, 3, [2], False)]
    )
    assert to_multiset(
        decontamination.remove_contaminated(
            docs, make_benchmark_df(spark, ITEMS)
        ).select("doc_id")
    ) == to_multiset([(61,)])


def test_empty_tables(spark):
    assert (
        decontamination.contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )
    assert decontamination.remove_contaminated(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)
