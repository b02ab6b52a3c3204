"""A word-level suffix array over one shard of training texts, with vectorized search for all test suffixes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.kernels.ragged import (
    columns_to_batch,
    split_batches,
    mark_run_starts,
    get_parent_indices,
    split_by_weight,
    concat_ranges,
)
from wakeline.llm.kernels.words import ALPHANUMERIC_LOWER_TABLE, split_words

LOCATIONS_PER_BATCH = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = mark_run_starts(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length *= 2
    return order


class BenchmarkItems:
    """Tokenized test texts.

    Suffix ``i`` starts at word ``offset[i]`` of item ``ids[i]`` and has ``remaining[i]`` words.
    """

    def __init__(self, items: pa.Table) -> None:
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_LOWER_TABLE)
        item_idx = get_parent_indices(words.bounds)
        self.numbers, self.vocabulary = words.numbered()
        self.ids = items["item_id"].combine_chunks().take(item_idx)
        self.offset = np.arange(len(item_idx)) - words.bounds[item_idx]
        self.remaining = words.counts[item_idx] - self.offset


class TrainingShard:
    """A suffix array index of training texts, each terminated by a unique sentinel.

    Test words are encoded with the shard's vocabulary, using -1 for out-of-vocabulary words.
    """

    def __init__(self, block: pa.RecordBatch, items: BenchmarkItems) -> None:
        words = split_words(block["text"], ALPHANUMERIC_LOWER_TABLE)
        word_ids, vocabulary = words.numbered()
        self.docs, self.sizes = block["doc"], words.counts
        self.firsts = words.bounds[:-1] + np.arange(len(block))
        self.symbols = np.insert(
            word_ids, words.bounds[1:], len(vocabulary) + np.arange(len(block))
        )
        self.order = build_suffix_array(self.symbols)
        self.tests = (
            pc.index_in(items.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[items.numbers]
        )
        self.remaining = items.remaining

    def agreement(
        self, positions: np.ndarray, suffixes: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of each test suffix and the text at its position, capped at ``limits``."""
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        step = 0
        while len(active):
            active = active[
                self.symbols[positions[active] + step]
                == self.tests[suffixes[active] + step]
            ]
            step += 1
            lengths[active] = step
            active = active[limits[active] > step]
        return lengths

    def bisect(
        self, suffixes: np.ndarray, limits: np.ndarray, after_equal: bool = False
    ) -> np.ndarray:
        """Return the suffix array insertion point for the first ``limits`` words of each test suffix."""
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self.order))
        while (is_active := low < high).any():
            middle = (low + high) // 2
            positions = self.order.take(middle, mode="clip")
            lengths = self.agreement(positions, suffixes, limits)
            is_less = self.symbols[positions + lengths] < self.tests.take(
                suffixes + lengths, mode="clip"
            )
            search_right = np.where(lengths == limits, after_equal, is_less) & is_active
            low = np.where(search_right, middle + 1, low)
            high = np.where(search_right, high, middle)
        return low

    def longest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of each test suffix's longest match.

        A longest match is always adjacent to the insertion point in the suffix array.
        """
        suffixes = np.arange(len(self.tests))
        insertion_points = self.bisect(suffixes, self.remaining)
        neighbours = self.order.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        lengths = np.array(
            [
                self.agreement(positions, suffixes, self.remaining)
                for positions in neighbours
            ]
        )
        return lengths.max(axis=0), neighbours[lengths.argmax(axis=0), suffixes]

    def occurrences(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(positions, suffixes)`` batches for all occurrences of each suffix's first ``lengths`` words."""
        low = self.bisect(suffixes, lengths)
        counts = self.bisect(suffixes, lengths, after_equal=True) - low
        for chunk in split_by_weight(counts, LOCATIONS_PER_BATCH):
            yield self.order[concat_ranges(low[chunk], counts[chunk])], np.repeat(
                suffixes[chunk], counts[chunk]
            )

    def locate(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document, word offset and document word count for each position."""
        text_idx = np.searchsorted(self.firsts, positions, side="right") - 1
        return (
            self.docs.take(text_idx),
            positions - self.firsts[text_idx],
            self.sizes[text_idx],
        )


def maximal_matches(
    batches: Iterator[pa.RecordBatch],
    tests: pa.Table,
    shard_bytes: int,
    window_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield every match that cannot be extended at either end.

    A match must span at least ``window_words`` words, or the whole item if the item is shorter.
    """
    items = BenchmarkItems(tests)
    min_lengths = np.minimum(items.offset + items.remaining, window_words)
    for block in split_batches(batches, "text", shard_bytes):
        shard = TrainingShard(block, items)
        matched = np.flatnonzero(shard.longest()[0] >= min_lengths)
        for positions, suffixes in shard.occurrences(matched, min_lengths[matched]):
            is_left_maximal = (items.offset[suffixes] == 0) | (
                shard.symbols[positions - 1] != shard.tests[suffixes - 1]
            )
            positions = positions[is_left_maximal]
            suffixes = suffixes[is_left_maximal]
            lengths = shard.agreement(positions, suffixes, items.remaining[suffixes])
            yield columns_to_batch(
                items.ids.take(suffixes),
                items.offset[suffixes],
                lengths,
                *shard.locate(positions),
            )


def record_matches(
    batches: Iterator[pa.RecordBatch], tests: pa.Table, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's longest match per test suffix, if it is longer than any earlier match in this task."""
    items = BenchmarkItems(tests)
    max_lengths = np.zeros(len(items.offset), np.int64)
    for block in split_batches(batches, "text", shard_bytes):
        shard = TrainingShard(block, items)
        lengths, positions = shard.longest()
        improved = np.flatnonzero(lengths > max_lengths)
        max_lengths[improved] = lengths[improved]
        yield columns_to_batch(
            items.ids.take(improved),
            items.offset[improved],
            lengths[improved],
            *shard.locate(positions[improved]),
        )
