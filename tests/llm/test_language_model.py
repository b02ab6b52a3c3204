"""Test the sharded language model against a dictionary-based Kneser-Ney reference implementation."""

import math
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import make_documents_df, generate_text, split_words
from wakeline.llm import language_model
from wakeline.llm.kernels import ngram_shards
from wakeline.llm.kernels.kneser_ney import (
    Smoothing,
    compute_count_of_counts,
    compute_word_stats,
)
from wakeline.sources.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CORPUS = list(
    enumerate(
        [
            *(generate_text(seed, 20 + 7 * seed) for seed in range(40)),
            generate_text(3, 41),
            None,
            "lonely",
        ]
    )
)


def extract_bigrams(text):
    return list(pairwise(["", *split_words(text), ""]))


def make_discount_fn(counts):
    n = Counter(counts)
    discounts = [0] + [
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    ]
    return lambda count: discounts[min(count, 3)]


def reference_perplexities(rows, leave_one_out):
    counts = Counter(bigram for _, text in CORPUS for bigram in extract_bigrams(text))
    continuation_counts = Counter(word for _, word in counts)
    counts_by_context = {}
    for (context, word), count in counts.items():
        counts_by_context.setdefault(context, Counter())[word] = count
    discount = make_discount_fn(counts.values())
    word_discount = make_discount_fn(continuation_counts.values())
    uniform_mass = sum(map(word_discount, continuation_counts.values())) / (
        len(continuation_counts) + 1
    )

    def compute_probability(context, word):
        next_counts = counts_by_context.get(context, Counter()) - Counter(
            {word: leave_one_out}
        )
        continuation_count = continuation_counts[word] - (
            leave_one_out and not next_counts[word]
        )
        unigram_prob = (
            continuation_count - word_discount(continuation_count) + uniform_mass
        ) / len(counts)
        backoff_mass = sum(map(discount, next_counts.values()))
        return (
            (
                next_counts[word]
                - discount(next_counts[word])
                + backoff_mass * unigram_prob
            )
            / next_counts.total()
            if next_counts
            else unigram_prob
        )

    return {
        doc_id: math.exp(
            -np.mean(
                [
                    math.log(compute_probability(*bigram))
                    for bigram in extract_bigrams(text)
                ]
            )
        )
        for doc_id, text in rows
    }


@pytest.mark.parametrize("leave_one_out", [False, True])
@pytest.mark.parametrize("sharded", [False, True])
def test_perplexities_match_reference(spark, monkeypatch, leave_one_out, sharded):
    if sharded:
        monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 6_000)
        monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
        monkeypatch.setattr(language_model, "FREQUENT_BIGRAMS", 60)
        monkeypatch.setattr(language_model, "TALLIES_PER_TASK", 3)
        monkeypatch.setattr(ngram_shards, "RUN_KEYS", 100)
    rows = (
        CORPUS
        if leave_one_out
        else [
            (1, generate_text(99, 200)),
            (2, "words never seen"),
            (3, None),
            CORPUS[5],
        ]
    )
    model = language_model.train_language_model(
        make_documents_df(spark, CORPUS), leave_one_out
    )
    scored_df = language_model.score_texts(
        make_documents_df(spark, rows), model
    ).select("doc_id", "perplexity")
    assert (model.counts.count() > 3) == sharded
    assert dict(scored_df.collect()) == pytest.approx(
        reference_perplexities(rows, leave_one_out), rel=2e-3
    )


def test_scores_are_independent_of_sharding(spark, monkeypatch):
    def compute_scores():
        docs = make_documents_df(spark, CORPUS)
        scored_df = language_model.score_texts(
            docs, language_model.train_language_model(docs, leave_one_out=True)
        )
        return sorted(
            scored_df.select("doc_id", *language_model.SCORE_COLUMNS).collect()
        )

    expected = compute_scores()
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 10_000)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 0)
    assert compute_scores() == expected


def test_training_cleans_up_shuffle_files(spark):
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        entries = (entry for directory in local_dirs for entry in os.walk(directory))
        return {
            f"{directory}/{name}"
            for directory, _, names in entries
            for name in names
            if name.endswith(".data")
        }

    def get_new_shuffle_bytes():
        return sum(
            spark._jvm.java.io.File(path).length()
            for path in list_shuffle_files() - existing_files
        )

    docs = materialize(make_documents_df(spark, CORPUS))
    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    model = language_model.train_language_model(docs)
    deadline = time.monotonic() + 2
    while get_new_shuffle_bytes() >= 2_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_new_shuffle_bytes() < 2_000
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_setting
    assert language_model.score_texts(docs, model).count() == len(CORPUS)


def test_scoring_limits_peak_shuffle_disk_usage(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 200_000)
    monkeypatch.setattr(language_model, "FREQUENT_BIGRAMS", 60)
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for directory, _, names in (
            entry for directory in local_dirs for entry in os.walk(directory)
        ):
            with suppress(FileNotFoundError):
                sizes |= {
                    name: os.path.getsize(f"{directory}/{name}")
                    for name in names
                    if name.endswith(".data")
                }
        return sizes

    docs = materialize(
        make_documents_df(
            spark, [(seed, generate_text(seed, 400)) for seed in range(300)]
        )
    )
    model = language_model.train_language_model(docs, leave_one_out=True)
    existing_files = get_shuffle_file_sizes()
    written_sizes = {}
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: language_model.score_texts(docs, model).collect())
        while wait([future], 0.01).not_done:
            current_sizes = {
                name: size
                for name, size in get_shuffle_file_sizes().items()
                if name not in existing_files
            }
            written_sizes, peak_bytes = written_sizes | current_sizes, max(
                peak_bytes, sum(current_sizes.values())
            )
    assert sorted(row.doc_id for row in future.result()) == list(range(300))
    assert 0 < peak_bytes < sum(written_sizes.values()) / 2


@pytest.mark.parametrize(
    "text", [generate_text(1, 3_000), "a a a a", ""], ids=["prose", "one word", "empty"]
)
def test_conditional_probabilities_sum_to_one(text):
    words, word_ids = np.unique(extract_bigrams(text), return_inverse=True)
    counts = np.zeros((len(words) + 1, len(words) + 1), np.int64)
    np.add.at(counts, tuple(word_ids.reshape(-1, 2).T), 1)
    context_ids, next_ids = np.nonzero(counts)
    word_stats = compute_word_stats(
        len(words), context_ids, counts[context_ids, next_ids], next_ids
    )
    smoothing = Smoothing(compute_count_of_counts(word_stats), False)
    surprisal_units = smoothing.surprisal(
        smoothing.weights(word_stats), np.indices(counts.shape), counts
    ).sum(axis=0)
    assert np.exp(-surprisal_units / ngram_shards.UNITS_PER_NAT).sum(
        axis=1
    ) == pytest.approx(1, rel=2e-3)


def test_empty_corpus_yields_uniform_model(spark):
    model = language_model.train_language_model(make_documents_df(spark, []))
    scored_row = language_model.score_texts(
        make_documents_df(spark, [(1, "any words")]), model
    ).first()
    # The vocabulary contains only the unknown token.
    assert (scored_row.perplexity, scored_row.novelty) == pytest.approx(
        (1, 1), rel=2e-3
    )
