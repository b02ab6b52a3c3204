"""Vectorized word splitting and hashing. All separators are ASCII, so UTF-8 can be split bytewise."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wakeline.llm.kernels.ragged import (
    unflatten_strings,
    flatten_strings,
    concat_ranges,
    reduce_sliding_windows,
)

SPACE = ord(" ")

# Translation tables that map every separator to a space. The last two also lowercase A-Z.
WHITESPACE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# 2**64 divided by the golden ratio, the standard multiplier for bit mixing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, stored in a flat buffer.

    ``joined[starts[i]:starts[i + 1]]`` is word ``i`` plus a trailing space. ``bounds`` holds the per-text word offsets.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning word IDs and the vocabulary."""
        encoded = unflatten_strings(self.joined, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        word_ids, vocabulary = self.numbered()
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )[word_ids]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined by single spaces. Ranges must be non-empty."""
        byte_ranges = zip(
            self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
        )
        return [self.joined[start:end] for start, end in byte_ranges]


def split_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> Words:
    """Translate texts with ``table`` and split them on spaces. ``texts`` must not contain nulls."""
    data, offsets = flatten_strings(texts)
    delimited = np.insert(
        np.frombuffer(data.translate(table), np.uint8), offsets[1:], SPACE
    )
    in_word = delimited != SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    joined = delimited[in_word | is_word_end]
    return Words(
        joined=joined.tobytes(),
        starts=np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1]),
        bounds=np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        ),
    )


def count_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> tuple[np.ndarray]:
    """Count the words that ``split_words`` would find in each text, without materializing them."""
    data, offsets = flatten_strings(texts)
    in_word = np.frombuffer(data.translate(table), np.uint8) != SPACE
    can_start_word = np.concatenate([[True], ~in_word])
    can_start_word[offsets] = True
    return (
        np.diff(
            np.searchsorted(np.flatnonzero(in_word & can_start_word[:-1]), offsets)
        ),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` word hashes."""
    return reduce_sliding_windows(hashes, width, hash_pairs)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = first * np.uint64(GOLDEN_RATIO_64) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(GOLDEN_RATIO_64)
    return mixed ^ (mixed >> np.uint64(29))
