"""Compute SimHash fingerprints and link near-duplicates by Hamming distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from wakeline.llm.kernels.ragged import (
    columns_to_batch,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from wakeline.llm.kernels.words import WHITESPACE_LOWER_TABLE, split_words

SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def simhash(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Compute each text's SimHash fingerprint: the bits set in more than half of its shingle hashes."""
    words = split_words(texts, WHITESPACE_LOWER_TABLE)
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    text_indices = get_parent_indices(lengths_to_offsets(counts))
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = words.passages(starts, starts + widths[text_indices])
    hashes = np.array(
        [xxh64_intdigest(shingle, SEED) for shingle in shingles], np.uint64
    )
    fingerprint_bytes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            text_indices * 256 + byte, minlength=len(texts) * 256
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(2 * (histograms @ _BYTE_TO_BITS) > counts[:, None], axis=1)
        )
    return [np.hstack(fingerprint_bytes).view(np.int64).ravel()]


def link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints in each tile pair and yield edges linking the near-duplicates.

    Each tile pair produces a forest with the same connected components as its pairs within ``max_distance``.
    """
    for batch in batches:
        forests = []
        for left, right in zip(
            *(tiles.to_numpy(zero_copy_only=False) for tiles in batch.columns)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(left_indices):
                forests.append(
                    _to_star_edges(np.stack([left[left_indices], right[right_indices]]))
                )
        if forests:
            yield columns_to_batch(*np.hstack(forests))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the smallest node in its connected component, excluding self-loops."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    labels = np.arange(len(nodes))
    while np.diff(labels[endpoints], axis=0).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        labels = labels[labels]
    return np.stack([nodes, nodes[labels]])[:, nodes != nodes[labels]]
