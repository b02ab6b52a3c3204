"""Integer codes that identify the words of a corpus, with no limit on vocabulary size.

A word's code is a 62-bit hash. *Common* words use their rank instead, which is cheaper to shuffle; all other words are
*rare*. Code 0 marks the start or end of a text. *Pairs* are two-row arrays of codes: first words, then second words.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from wakeline.llm.kernels.ragged import mark_run_starts, concat_ranges
from wakeline.llm.kernels.words import Words, hash_pairs, split_words

# Both the number of possible hash codes and the lowest one, so hashes never overlap with ranks.
HASH_SPACE_SIZE = 1 << 62


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word using only vectorized operations.

    Each 8-byte chunk is hashed with its distance from the end of the word, and the chunk hashes are summed.
    """
    uint64_view = np.ndarray(
        len(words.joined) + 1, "<u8", words.joined + bytes(8), strides=1
    )

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (ends - starts).view(np.uint64)
        chunks = uint64_view[starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
        return hash_pairs(hash_pairs(chunks, np.uint64(0)), remaining_bytes)

    starts = words.starts[:-1]
    ends = words.starts[1:] - 1
    hashes = hash_chunks(starts, ends)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_idx] - starts[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx]
            + 8 * concat_ranges(np.ones_like(long_idx), n_extra_chunks),
            ends[word_idx],
        ),
    )
    return hashes


def build_hash_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes with a 0 at each text boundary, and the offsets of each text's bigrams."""
    words = split_words(texts)
    hashes = (hash_words(words) >> 2).view(np.int64) + HASH_SPACE_SIZE
    return np.insert(hashes, words.bounds, 0), words.bounds + np.arange(
        len(words.bounds)
    )


def encode_bigram_keys(word_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of word IDs from a ``Numbering`` into one 64-bit key."""
    return word_ids[0] << 32 | word_ids[1]


@dataclass(frozen=True)
class Numbering:
    """Maps the ``common`` ranks and sorted ``rare`` hashes to consecutive word IDs, so a pair fits in one key."""

    common: int
    rare: np.ndarray

    @classmethod
    def of(cls, n_common: int, *codes: np.ndarray) -> "Numbering":
        """Build a numbering that covers all the given codes."""
        rare = np.sort(
            np.concatenate(
                [
                    np.zeros(0, np.int64),
                    *(np.extract(c >= HASH_SPACE_SIZE, c) for c in codes),
                ]
            )
        )
        return cls(n_common, rare[mark_run_starts(rare)])

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the ID assigned to out-of-vocabulary words."""
        return self.common + len(self.rare)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Map codes to word IDs."""
        word_ids = np.minimum(codes, self.size)
        if len(self.rare):
            rare_idx = np.flatnonzero(codes >= HASH_SPACE_SIZE)
            vocab_idx = self._rare_words.get_indexer(codes.take(rare_idx))
            word_ids.put(
                rare_idx, np.where(vocab_idx >= 0, self.common + vocab_idx, self.size)
            )
        return word_ids

    def codes(self, word_ids: np.ndarray) -> np.ndarray:
        """Map word IDs back to codes. Inverse of ``numbers``."""
        codes = word_ids.copy()
        rare_idx = np.flatnonzero(word_ids >= self.common)
        codes.put(rare_idx, self.rare[word_ids.take(rare_idx) - self.common])
        return codes

    def keys(self, pairs: np.ndarray) -> np.ndarray:
        """Encode each pair as a key, preserving sort order."""
        return encode_bigram_keys(self.numbers(pairs))

    def pairs(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into pairs. Inverse of ``keys``."""
        return self.codes(np.array([keys >> 32, keys & (1 << 32) - 1]))

    @cached_property
    def _rare_words(self) -> pd.Index:
        return pd.Index(self.rare)
