"""Test quality metrics against a pure-Python reference, and filtering decisions against held-out labels."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.llm.support import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    to_multiset,
    make_documents_df,
    generate_text,
    read_document_rows,
    split_words,
    write_input_tables,
)
from wakeline.llm import queries
from wakeline.llm.quality import assess_quality, remove_low_quality

NORMAL_ROWS = [(seed, generate_text(seed, 30 + 3 * seed)) for seed in range(200)]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def sample_text(vocabulary, seed):
    return " ".join(map(str, random.Random(seed).choices(vocabulary, k=300)))


def test_metrics_match_reference(spark, sample, tmp_path):
    borderline = [(n, f"a b c d e {generate_text(n, n)} a b c d e") for n in (39, 40)]
    rows = [
        *read_document_rows(sample),
        *EDGE_CASE_ROWS,
        *borderline,
        (1, "x\n\n \n \nx\nx\r\n<#>|😀\nx"),
        (2, "a " * 6),
        (3, "a " * 5),
    ]
    actual = queries.quality_verdicts(
        spark, write_input_tables(tmp_path, rows)
    ).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert all(row.kept is False for row in actual if row.base_failed)


def test_score_thresholds_separate_good_and_bad_documents_that_pass_heuristics(
    spark, sample
):
    passed_df = queries.quality_verdicts(spark, sample).filter("NOT base_failed")
    labelled_df = passed_df.join(queries.read_input(spark, sample, "labels"), "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.5


@pytest.mark.parametrize("copies", [0, 400])
def test_score_thresholds_reject_outliers_regardless_of_duplicates(spark, copies):
    rare_words_row = (500, sample_text(range(10**6), 1))
    common_words_row = (501, sample_text(VOCABULARY[:8], 2))
    near_duplicates = [
        (1_000 + n, f"{generate_text(999, 200)} {VOCABULARY[n % 50]}")
        for n in range(copies)
    ]
    noisy_duplicates = [(502, sample_text(range(10**6), 3))] * 5
    result_df = assess_quality(
        make_documents_df(
            spark,
            [
                *NORMAL_ROWS,
                rare_words_row,
                common_words_row,
                *noisy_duplicates,
                *near_duplicates,
            ],
        )
    )
    rejected_df = result_df.filter("NOT kept").selectExpr(
        "doc_id", "base_failed", "perplexity < min_perplexity"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [(500, False, False), (501, False, True), *[(502, False, True)] * 5]
    )


@pytest.mark.parametrize("other_words", [0, 600_000])
def test_rejects_noisy_documents_regardless_of_vocabulary_size(spark, other_words):
    # Deliberately corrupted: every third word is a noise token that occurs nowhere else.
    noisy_rows = [
        (
            seed,
            " ".join(
                word if n % 3 else f"zq{seed}x{n}"
                for n, word in enumerate(generate_text(seed, 600).split())
            ),
        )
        for seed in range(500, 505)
    ]
    words = [f"w{n}" for n in range(other_words)] * 4
    random.Random(1).shuffle(words)
    other_lang_rows = [
        (1_000 + start, " ".join(words[start : start + 2_000]))
        for start in range(0, len(words), 2_000)
    ]
    docs = make_documents_df(
        spark, [*NORMAL_ROWS, *noisy_rows, *other_lang_rows]
    ).withColumn("lang", expr("if(doc_id < 1000, 'xx', 'yy')"))
    rejected_df = assess_quality(docs).filter("NOT kept").select("doc_id")
    assert to_multiset(rejected_df) == to_multiset(
        (doc_id,) for doc_id, _ in noisy_rows
    )


@pytest.mark.parametrize("vocabulary", [20_000, 600_000])
def test_unknown_words_do_not_collide_with_large_vocabulary(spark, vocabulary):
    words = [f"w{n}" for n in range(vocabulary)] * 4
    random.Random(1).shuffle(words)
    normal_rows = [
        (start, " ".join(words[start : start + 2_000]))
        for start in range(0, len(words), 2_000)
    ]
    # Synthetic noise: none of these words occurs in any other document.
    noisy_row = (-1, " ".join(f"zq{n}" for n in range(2_000)))
    rejected_df = (
        assess_quality(make_documents_df(spark, [*normal_rows, noisy_row]))
        .filter("NOT kept")
        .select("doc_id")
    )
    assert to_multiset(rejected_df) == to_multiset([(-1,)])


def test_score_thresholds_are_computed_per_language(spark, nothing_is_small):
    other_lang_rows = [
        (1_000 + seed, sample_text(range(10**6), seed)) for seed in range(20)
    ]
    mislabelled = (500, sample_text(range(10**6), 99))
    docs = make_documents_df(
        spark,
        [
            *NORMAL_ROWS,
            NORMAL_ROWS[7],
            (None, generate_text(300, 90)),
            mislabelled,
            (501, None),
            *other_lang_rows,
        ],
    )
    docs = docs.withColumn(
        "lang", when(col("doc_id") >= 1_000, None).otherwise(col("lang"))
    )
    assert to_multiset(remove_low_quality(docs)) == to_multiset(
        row for row in docs.collect() if row.doc_id not in (500, 501)
    )


def test_empty_table(spark):
    assert assess_quality(make_documents_df(spark, [])).count() == 0
