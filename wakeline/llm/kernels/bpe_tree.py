"""Divide-and-conquer BPE encoding of long texts, and BPE decoding.

A token sequence is the correct encoding of its bytes if and only if every adjacent pair is the correct encoding of
its own bytes. So once a re-encoded window around a split starts and ends with the same tokens as the two halves had
there, every adjacent pair comes from a correct encoding, and the merged sequence is the encoding of the full text.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.kernels.bpe import BpeVocabulary
from wakeline.llm.kernels.pretokens import mark_pretoken_starts
from wakeline.llm.kernels.ragged import (
    columns_to_batch,
    split_batches,
    flatten_strings,
    to_list_array,
)


class Tokens(NamedTuple):
    """Token ids and a mask of those that start a pre-token. Merges never cross a pre-token boundary."""

    ids: np.ndarray
    opens: np.ndarray


def halve(
    batches: Iterator[pa.RecordBatch], vocabulary: BpeVocabulary, leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into leaves, emitting ``doc``, ``start``, ``data`` and a bitmap of pre-token starts for each.

    Texts are split recursively at the middle byte, which may fall inside a word or a multi-byte character.
    """
    for batch in split_batches(batches, "text"):
        data, offsets = flatten_strings(batch["text"])
        start_mask = mark_pretoken_starts(data, offsets, vocabulary.specials)
        leaves = [
            (
                row_index,
                start - text_start,
                data[start:end],
                np.packbits(start_mask[start:end]).tobytes(),
            )
            for row_index, (text_start, text_end) in enumerate(
                pairwise(offsets.tolist())
            )
            for start, end in _split_into_leaves(text_start, text_end, leaf_bytes)
        ]
        row_indices, *columns = map(pa.array, zip(*leaves))
        yield columns_to_batch(batch["doc"].take(row_indices), *columns)


def encode_leaves(
    batches: Iterator[pa.RecordBatch], vocabulary: BpeVocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each leaf, replacing its ``data`` and ``bitmap`` columns with the two ``Tokens`` arrays."""
    for batch in split_batches(batches, "data"):
        data, offsets = flatten_strings(batch["data"])
        bitmaps = zip(batch["bitmap"].to_pylist(), np.diff(offsets))
        is_start = np.concatenate(
            [
                np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
                for bits, size in bitmaps
            ]
        )
        is_boundary = np.append(is_start, 1)
        is_boundary[offsets] = 1
        pretoken_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = vocabulary.encode_pieces(data, pretoken_offsets)
        start_mask = np.zeros(len(ids), bool)
        start_mask[id_offsets[:-1]] = is_start[pretoken_offsets[:-1]]
        leaf_offsets = id_offsets[np.searchsorted(pretoken_offsets, offsets)]
        yield columns_to_batch(
            *batch.drop_columns(["data", "bitmap"]).columns,
            to_list_array(ids, leaf_offsets),
            to_list_array(start_mask, leaf_offsets)
        )


def concatenate_leaves(leaves: pa.Table, vocabulary: BpeVocabulary) -> pa.Array:
    """Merge one text's encoded leaves into a single-row list array of token ids."""
    leaves = leaves.sort_by("start")
    ids = _concatenate(
        list(map(Tokens, leaves["ids"].to_numpy(), leaves["opens"].to_numpy())),
        vocabulary,
    ).ids
    return to_list_array(ids, np.array([0, len(ids)]))


def decode(token_ids: pa.Array, vocabulary: BpeVocabulary) -> list[pa.Array]:
    """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
    data, token_offsets = vocabulary.spell(token_ids.flatten().fill_null(-1).to_numpy())
    offsets = token_ids.offsets.to_numpy()
    byte_ranges = pairwise(token_offsets[offsets - offsets[0]].tolist())
    return [
        pa.array(
            [data[start:end].decode(errors="replace") for start, end in byte_ranges]
        )
    ]


def _split_into_leaves(start: int, end: int, leaf_bytes: int) -> list[tuple[int, int]]:
    if end - start <= leaf_bytes:
        return [(start, end)]
    middle = (start + end) // 2
    return _split_into_leaves(start, middle, leaf_bytes) + _split_into_leaves(
        middle, end, leaf_bytes
    )


def _concatenate(leaves: Sequence[Tokens], vocabulary: BpeVocabulary) -> Tokens:
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return _merge_at_boundary(
        _concatenate(leaves[:mid], vocabulary),
        _concatenate(leaves[mid:], vocabulary),
        vocabulary,
    )


def _merge_at_boundary(
    left: Tokens, right: Tokens, vocabulary: BpeVocabulary
) -> Tokens:
    """Re-encode a window around the boundary, doubling it until each end is unchanged or at the pre-token's edge."""
    ids, start_mask = (np.concatenate(halves) for halves in zip(left, right))
    boundary = len(left.ids)
    if start_mask[boundary]:
        return Tokens(ids, start_mask)
    min_start = np.flatnonzero(left.opens).max(initial=0)
    max_end = boundary + np.flatnonzero(right.opens).min(initial=len(right.ids))
    # Start with a window wide enough to cover a special token that was split across the boundary.
    radius = max(map(len, vocabulary.specials), default=1)
    while True:
        start = max(min_start, boundary - radius)
        end = min(max_end, boundary + radius)
        data, _ = vocabulary.spell(ids[start:end])
        window, _ = vocabulary.encode_pieces(data, np.array([0, len(data)]))
        if (start == min_start or window[0] == ids[start]) and (
            end == max_end or window[-1] == ids[end - 1]
        ):
            inner = np.zeros(len(window) - 1, bool)
            return Tokens(
                np.r_[ids[:start], window, ids[end:]],
                np.r_[start_mask[: start + 1], inner, start_mask[end:]],
            )
        radius *= 2
