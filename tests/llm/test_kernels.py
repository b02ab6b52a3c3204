"""Test the array kernels, including edge-case batches a task may receive: no words, or a single short text."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wakeline.llm.decontamination import WORD_PATTERN
from wakeline.llm.kernels import ngram_shards, phrases, ragged, suffix_arrays
from wakeline.llm.kernels.fingerprints import simhash
from wakeline.llm.kernels.word_codes import HASH_SPACE_SIZE, hash_words
from wakeline.llm.kernels.word_statistics import word_statistics
from wakeline.llm.kernels.words import (
    ALPHANUMERIC_LOWER_TABLE,
    count_words,
    split_words,
)


@given(st.lists(st.text(), min_size=2))
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(texts)[1:], ALPHANUMERIC_LOWER_TABLE)
    expected = [
        [word.encode().lower() for word in re.findall(WORD_PATTERN, text)]
        for text in texts[1:]
    ]
    indices = np.arange(words.bounds[-1])
    assert (
        ragged.to_list_array(
            pa.array(words.passages(indices, indices + 1), pa.binary()), words.bounds
        ).to_pylist()
        == expected
    )


@given(st.lists(st.text() | st.text("aZ9é _\0"), min_size=2))
def test_count_words_matches_regex_on_sliced_array(texts):
    (counts,) = count_words(pa.array(texts)[1:], ALPHANUMERIC_LOWER_TABLE)
    assert counts.tolist() == [
        len(re.findall(WORD_PATTERN, text)) for text in texts[1:]
    ]


@given(st.lists(st.text(max_size=30)), st.integers(1, 40))
def test_split_batches_preserves_rows_and_exceeds_size_only_on_last_row(
    texts, block_bytes
):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    blocks = [
        block["text"].to_pylist()
        for block in ragged.split_batches([batch], "text", block_bytes)
    ]
    assert sum(blocks, []) == texts
    assert all(len("".join(block[:-1]).encode()) < block_bytes for block in blocks)


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert (
        ngram_shards.unpack(
            ngram_shards.pack_array(np.array(values, np.int64))
        ).tolist()
        == values
    )


def test_serialized_bigram_size_grows_little_with_shard_count():
    words = np.arange(1, 1 << 16)
    bigrams = np.unique(np.random.default_rng(1).choice(words, (2, 400_000)), axis=1)

    def measure_serialized_size(num_shards):
        sharder = ngram_shards.NgramSharder(
            num_shards, (HASH_SPACE_SIZE + words, words)
        )
        rows = sharder.deal(bigrams, np.ones(bigrams.shape[1], np.int64))
        unpacked = np.hstack([sharder.unpack_pairs(row)[0] for row in rows])
        assert np.array_equal(unpacked[:, np.lexsort(unpacked[::-1])], bigrams)
        return sum(
            len(row[field]) for row in rows for field in ("rare", "keys", "values")
        )

    assert measure_serialized_size(200) < 1.15 * measure_serialized_size(3)


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "é", "abcdefgh", "12345678", " "])).map(
            "".join
        )
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = " ".join(texts).split()
    hashes = hash_words(split_words(pa.array(texts or [""]))).tolist()
    assert hashes == [hash_words(split_words(pa.array([word])))[0] for word in words]
    assert len(set(hashes)) == len(set(words))


def test_ngram_hash_collisions_are_not_counted_as_repeats(monkeypatch):
    monkeypatch.setattr(
        f"{word_statistics.__module__}.hash_pairs",
        lambda first, second: np.zeros_like(first),
    )
    texts = pa.array(["a b c d e f g", "a b c d e x a b c d e y", "a b c d e f g"])
    assert word_statistics(texts, 5)[2].tolist() == [0, 10, 0]


@pytest.mark.parametrize("texts", [[""], ["", " \n", ""], ["a"], ["a b c"]])
def test_kernels_handle_empty_and_short_texts(texts):
    batch = pa.record_batch({"doc": range(len(texts)), "text": texts})
    counts = [len(text.split()) for text in texts]
    assert (simhash(batch["text"], 4)[0] != 0).tolist() == list(map(bool, counts))
    assert np.array(word_statistics(batch["text"], 5)).tolist() == [
        counts,
        counts,
        [0] * len(texts),
    ]
    assert (
        np.diff(ngram_shards.NgramSharder(1).pairs_of(batch["text"])[1]) - 1
    ).tolist() == counts
    assert sum(map(len, phrases.anchor_stretches([batch], 50, 8))) == 0
    benchmark = pa.table({"item_id": [1, 2], "text": ["a", "x y"]})
    assert sum(
        map(len, suffix_arrays.maximal_matches([batch], benchmark, 100, 13))
    ) == any(counts)
