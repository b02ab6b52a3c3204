"""Per-text word statistics for a block of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.kernels.ragged import (
    unflatten_strings,
    mark_run_starts,
    get_parent_indices,
    reduce_sliding_windows,
    sum_segments,
)
from wakeline.llm.kernels.word_codes import hash_words
from wakeline.llm.kernels.words import Words, hash_pairs, split_words, hash_windows


def word_statistics(texts: pa.Array, window_words: int) -> list[np.ndarray]:
    """Count each text's words, the code points in those words, and the words in windows repeated within the text."""
    words = split_words(texts)
    normalized_texts = unflatten_strings(words.joined, words.starts[words.bounds]).view(
        pa.large_string()
    )
    windows, text_idx = _find_repeat_candidates(words, window_words)
    positions = np.flatnonzero(_mark_covered_words(words, windows, window_words))
    word_ids = (
        unflatten_strings(words.joined, words.starts)
        .take(positions)
        .dictionary_encode()
        .indices.to_numpy()
    )
    ngram_ids = reduce_sliding_windows(word_ids, window_words, _factorize_pairs)[
        np.searchsorted(positions, windows)
    ]
    text_ngram_ids = _factorize_pairs(text_idx, ngram_ids)
    is_covered = _mark_covered_words(
        words, windows[np.bincount(text_ngram_ids)[text_ngram_ids] > 1], window_words
    )
    return [
        words.counts,
        pc.utf8_length(normalized_texts).to_numpy() - words.counts,
        sum_segments(is_covered, words.bounds),
    ]


def _find_repeat_candidates(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return windows whose hash repeats within a text, and their text indices. Only these need exact comparison."""
    windows = words.windows(width)
    text_idx = get_parent_indices(words.bounds)[windows]
    hashes = hash_pairs(
        hash_windows(hash_words(words), width)[windows], text_idx.view(np.uint64)
    )
    sorted_hashes = np.sort(hashes)
    is_duplicate = pc.is_in(
        hashes, pa.array(sorted_hashes[~mark_run_starts(sorted_hashes)])
    ).to_numpy(zero_copy_only=False)
    return windows[is_duplicate], text_idx[is_duplicate]


def _mark_covered_words(words: Words, windows: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by at least one window."""
    is_covered = np.zeros(words.bounds[-1], bool)
    is_covered[windows[:, None] + np.arange(width)] = True
    return is_covered


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct ``(first, second)`` pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
