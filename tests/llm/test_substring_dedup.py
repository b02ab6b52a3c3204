"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    split_words,
    write_input_tables,
)
from tests.support.compare import assert_matches_sql
from wakeline.llm import queries, substring_dedup


def brute_force_dedup(rows, width):
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - width + 1):
            min_doc_ids.setdefault(words[i : i + width], doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - width + 1 if doc_id is not None else 0)
        removed_offsets = {
            i + n
            for i in starts
            if min_doc_ids[words[i : i + width]] < doc_id
            for n in range(width)
        }
        yield doc_id, len(words), len(removed_offsets), [
            word for i, word in enumerate(words) if i not in removed_offsets
        ]


def assert_matches_brute_force(spark, rows, width):
    actual = substring_dedup.remove_repeated_passages(
        make_documents_df(spark, rows), width
    ).collect()
    assert to_multiset(
        (*row[:3], split_words(row.text)) for row in actual
    ) == to_multiset(brute_force_dedup(rows, width))
    assert any(0 < row.n_removed < row.n_words for row in actual)


def make_overlapping_documents(count):
    """Build documents containing overlapping excerpts of two source texts, each excerpt about one window long."""
    rng = random.Random(8)
    sources = [generate_text(seed, 160).split() for seed in (1, 2)]

    def sample_excerpt():
        start = rng.randrange(100)
        return " ".join(rng.choice(sources)[start : start + rng.randint(45, 70)])

    return [
        (
            rng.randrange(count),
            f"{sample_excerpt()}\n{generate_text(100 + n, n % 20)}\t{sample_excerpt()}",
        )
        for n in range(count)
    ]


def test_query_matches_reference_sql(spark, sample, tmp_path):
    for input_dir in (
        sample,
        write_input_tables(
            tmp_path, [*make_overlapping_documents(40), *EDGE_CASE_ROWS]
        ),
    ):
        assert_matches_sql(
            queries.repeated_passages(spark, input_dir),
            input_dir,
            queries.get_reference_sql("repeated_passages"),
        )


def test_skewed_keys_match_brute_force(spark, monkeypatch, nothing_is_small):
    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", 12)
    duplicates = [(1_000 + n // 2, generate_text(7, 90)) for n in range(80)]
    assert_matches_brute_force(
        spark,
        [
            *make_overlapping_documents(60),
            *duplicates,
            (2_000, "echo " * 300),
            (2_001, "echo " * 50),
        ],
        50,
    )


@pytest.mark.parametrize("width", [1, 11])
def test_dense_repeats_with_custom_window_widths(spark, width):
    rng = random.Random(width)
    rows = [
        (n, " ".join([*rng.choices("ab", k=rng.randrange(60)), f"own{n}"]))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_preserves_whitespace_and_intra_document_repeats(spark):
    docs = make_documents_df(
        spark, [(1, "a b c  a b c"), (2, "x\ty\n\na b c z\nw"), (3, None)]
    )
    assert to_multiset(substring_dedup.find_repeated_spans(docs, 3)) == to_multiset(
        [(2, 2, 5)]
    )
    deduped_df = substring_dedup.remove_repeated_passages(docs, 3)
    assert to_multiset(deduped_df) == to_multiset(
        [(1, 6, 0, "a b c  a b c"), (2, 7, 3, "x\ty\n\nz\nw"), (3, 0, 0, "")]
    )


def test_empty_table(spark):
    assert (
        substring_dedup.remove_repeated_passages(make_documents_df(spark, [])).count()
        == 0
    )
