"""Passage deduplication: split texts into segments, verify duplicate phrases, and locate their occurrences."""

import re
from collections.abc import Iterator
from itertools import compress, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from wakeline.llm.kernels.ragged import (
    columns_to_batch,
    split_batches,
    lengths_to_offsets,
    mark_run_starts,
    get_parent_indices,
    reduce_sliding_windows,
)
from wakeline.llm.kernels.words import split_words, hash_windows

_WORD_WITH_SPACING_RE = re.compile(r"\S+\s*", re.ASCII)


def anchor_stretches(
    batches: Iterator[pa.RecordBatch], width: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``doc``, ``key``, ``start`` and ``end`` for each segment of consecutive windows sharing a minimizer.

    A window's minimizer is its smallest shingle hash, which becomes the segment's ``key``.
    """
    for block in split_batches(batches, "text"):
        words = split_words(block["text"])
        windows = words.windows(width)
        minimizers = reduce_sliding_windows(
            hash_windows(words.hashes(), anchor_words),
            width - anchor_words + 1,
            np.minimum,
        )[windows]
        text_idx = get_parent_indices(words.bounds)[windows]
        run_starts = np.flatnonzero(
            mark_run_starts(minimizers) | mark_run_starts(text_idx)
        )
        starts = windows[run_starts] - words.bounds[text_idx[run_starts]]
        ends = starts + np.diff(run_starts, append=len(windows)) + width - 1
        yield columns_to_batch(
            block["doc"].take(text_idx[run_starts]),
            minimizers[run_starts].view(np.int64),
            starts,
            ends,
        )


def quote_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each document's ``stretches`` into rows of ``doc``, ``key``, ``start`` and segment text."""
    for block in split_batches(batches, "text"):
        words = split_words(block["text"])
        text_idx = get_parent_indices(block["stretches"].offsets.to_numpy())
        keys, starts, ends = (
            field.to_numpy() for field in block["stretches"].flatten().flatten()
        )
        segments = words.passages(
            words.bounds[text_idx] + starts, words.bounds[text_idx] + ends
        )
        yield columns_to_batch(
            block["doc"].take(text_idx), keys, starts, pa.array(segments, pa.string())
        )


def find_repeats(shard: pa.Table, width: int) -> pa.Table:
    """Return ``doc``, ``start`` and ``end`` for each occurrence of a duplicate phrase outside its first document."""
    doc_ids = shard["doc"].combine_chunks().field("id").to_numpy()
    shard, doc_ids = shard.take(np.argsort(doc_ids)), np.sort(doc_ids)
    words = split_words(shard["text"].combine_chunks())
    # Encode each word as one character so passages can be sliced, hashed and matched as strings.
    encoded = (
        words.numbered()[0].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    segments = [encoded[start:end] for start, end in pairwise(words.bounds.tolist())]

    automaton = ahocorasick.Automaton()
    for phrase, first_id in confirm_phrases(segments, doc_ids.tolist(), width):
        automaton.add_word(phrase, (len(phrase), first_id))
    automaton.make_automaton()
    matches = [
        (row, start + last_idx + 1 - length, start + last_idx + 1)
        for row, (segment, start, doc_id) in enumerate(
            zip(segments, shard["start"].to_pylist(), doc_ids.tolist())
        )
        if start is not None and len(automaton)
        for last_idx, (length, first_id) in automaton.iter(segment)
        if first_id < doc_id
    ]
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table({"doc": shard["doc"].take(rows), "start": starts, "end": ends})


def confirm_phrases(
    segments: list[str], doc_ids: list[int], width: int
) -> Iterator[tuple[str, int]]:
    """Yield each phrase that occurs in at least two documents, with its lowest document ID.

    Segments must be sorted by ascending document ID. Consecutive windows that always occur together are merged into
    one phrase, so every occurrence of a window is part of an occurrence of its whole phrase.
    """
    id_ranges: dict[str, list[int]] = {}
    for segment, doc_id in zip(segments, doc_ids):
        id_ranges.setdefault(segment, [doc_id, doc_id])[1] = doc_id
    unique_segments, seen = list(id_ranges), {}
    windows = (
        text[start : start + width]
        for text in unique_segments
        for start in range(len(text) - width + 1)
    )
    first_occurrence = np.array(
        [seen.setdefault(window, idx) for idx, window in enumerate(windows)]
    )
    offsets = lengths_to_offsets([len(text) - width + 1 for text in unique_segments])
    segment_idx = get_parent_indices(offsets)
    first_id, last_id = np.array(list(id_ranges.values()))[segment_idx].T

    def count_by_window(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(first_occurrence))

    is_duplicate = (
        count_by_window(first_occurrence[last_id > first_id[first_occurrence]]) > 0
    )
    n_consecutive = count_by_window(
        first_occurrence[
            ~mark_run_starts(segment_idx)
            & (first_occurrence == np.roll(first_occurrence, 1) + 1)
        ]
    )
    extends_prev = (n_consecutive == count_by_window(first_occurrence)) & (
        n_consecutive == np.roll(count_by_window(first_occurrence), 1)
    )
    for first, last in zip(
        np.flatnonzero(is_duplicate & ~extends_prev),
        np.flatnonzero(is_duplicate & ~np.roll(extends_prev, -1)),
    ):
        offset = offsets[segment_idx[first]]
        yield unique_segments[segment_idx[first]][
            first - offset : last - offset + width
        ], int(first_id[first])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each document's ``spans``, yielding ``doc_id``, original and removed word counts, and the cleaned text."""
    for block in split_batches(batches, "text"):
        n_words, n_removed, cleaned = zip(
            *map(_remove_spans, block["text"].to_pylist(), block["spans"].to_pylist())
        )
        yield columns_to_batch(
            block["doc_id"], pa.array(n_words), pa.array(n_removed), pa.array(cleaned)
        )


def _remove_spans(text: str, spans: list[dict] | None) -> tuple[int, int, str]:
    if not spans:
        return len(text.encode().split()), 0, text
    words = _WORD_WITH_SPACING_RE.findall(text)
    keep_mask = np.ones(len(words), bool)
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False
    return (
        len(words),
        int((~keep_mask).sum()),
        "".join(compress(words, keep_mask.tolist())),
    )
