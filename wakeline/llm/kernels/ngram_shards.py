"""Word and bigram counting and lookup over sharded, sorted arrays.

Emitting one row per bigram would shuffle several times the corpus size. Instead, each task sorts the bigrams of a *run*
(a chunk of consecutive texts) and emits one row per shard, with ``keys`` and ``values`` compressed to a few bytes per
bigram and the ``rare`` words deduplicated.

Each rare word is owned by one shard, which receives every bigram containing it and so has its complete statistics.
Bigrams of two common words are distributed across all shards, and the per-shard statistics for common words are summed
afterwards. For these bigrams, the shard ID and first word determine the second word modulo the shard count, so only the
quotient is sent. The savings grow as the shard count increases and the keys in each row become sparser.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext

from wakeline.llm.kernels.kneser_ney import (
    WORD_STATS_ROWS,
    UNITS_PER_NAT,
    Smoothing,
    compute_count_of_counts,
    compute_word_stats,
)
from wakeline.llm.kernels.ragged import (
    split_batches,
    mark_run_starts,
    to_list_array,
    get_parent_indices,
    sum_segments,
)
from wakeline.llm.kernels.word_codes import (
    HASH_SPACE_SIZE,
    Numbering,
    encode_bigram_keys,
    build_hash_sequence,
)
from wakeline.llm.kernels.words import hash_pairs

RUN_KEYS = 1 << 20
TEXTS_PER_CHUNK = 50_000
# Minimum occurrences within a run for a word to become a common-word candidate.
MIN_COMMON_COUNT = 3

Counts = tuple[np.ndarray, np.ndarray]
_Whole = TypeVar("_Whole")
_EMPTY_COUNTS = (np.zeros(0, np.int64), np.zeros(0, np.int64))
_KEY_VALUE_FIELDS = [("keys", pa.binary()), ("values", pa.binary())]
_SHARD_FIELDS = [("shard", pa.int32()), ("rare", pa.binary()), *_KEY_VALUE_FIELDS]


def pack_array(values: np.ndarray) -> bytes:
    """Compress an integer array by row and byte plane, so unused high bytes take almost no space."""
    rows = np.ascontiguousarray(np.atleast_2d(values), "<i8")
    stream = zstandard.ZstdCompressor(1).compressobj(rows.nbytes)
    used_bits = np.bitwise_or.reduce(rows, axis=1).tolist()
    planes = (
        row.view(np.uint8)[byte::8].copy() if bits >> 8 * byte else bytes(len(row))
        for byte in range(8)
        for row, bits in zip(rows, used_bits)
    )
    packed = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*packed, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_array`` into a flat array."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def pack_sorted(keys: np.ndarray, values: np.ndarray) -> dict[str, bytes]:
    """Serialize sorted keys and their values as row fields, delta-encoding the keys."""
    return {"keys": pack_array(np.diff(keys, prepend=0)), "values": pack_array(values)}


def unpack_sorted(row: dict) -> Counts:
    """Deserialize the keys and values written by ``pack_sorted``."""
    return np.cumsum(unpack(row["keys"])), unpack(row["values"])


def added(parts: Iterable[Counts]) -> Counts:
    """Sum values by key across all parts, returning the result sorted by key."""
    keys, values = map(np.concatenate, zip(_EMPTY_COUNTS, *parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(mark_run_starts(keys))
    return keys[group_starts], sum_segments(
        values[order], np.append(group_starts, len(keys))
    )


def lookup_counts(table: Counts, keys: np.ndarray) -> np.ndarray:
    """Look up each key's count by binary search, returning 0 for missing keys."""
    table_keys, counts = table
    if not len(table_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(table_keys, keys), len(table_keys) - 1)
    return counts[indices] * (table_keys[indices] == keys)


@dataclass(frozen=True)
class NgramSharder:
    """Partitions words and bigrams into ``count`` shards and counts them per shard.

    ``ranks`` maps common-word hashes to their codes. It affects only shard assignment, never scores.
    """

    count: int
    ranks: Counts = _EMPTY_COUNTS

    @property
    def common(self) -> int:
        """The number of common words, including the text boundary marker."""
        return len(self.ranks[0]) + 1

    def pairs_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bigrams and their per-text offsets."""
        codes, offsets = build_hash_sequence(texts)
        rank_idx = self._common_words.get_indexer(codes)
        common_idx = np.flatnonzero(rank_idx >= 0)
        codes[common_idx] = self.ranks[1][rank_idx[common_idx]]
        return np.array([codes[:-1], codes[1:]]), offsets

    def homes(self, pairs: np.ndarray) -> np.ndarray:
        """Return the shard IDs for each pair's first and second word. They can differ only if both words are rare."""
        shard_ids = np.tile(
            self._remainders(pairs[1] - self._offsets(pairs[0])), (2, 1)
        )
        rare_first, rare_second = map(np.flatnonzero, pairs >= HASH_SPACE_SIZE)
        first_owners = self._owners(pairs[0][rare_first])
        second_owners = self._owners(pairs[1][rare_second])
        shard_ids[0][rare_second], shard_ids[1][rare_first] = (
            second_owners,
            first_owners,
        )
        shard_ids[0][rare_first], shard_ids[1][rare_second] = (
            first_owners,
            second_owners,
        )
        return shard_ids

    def propose_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the counts of common-word candidates in each run of texts, one row per shard."""
        sequences = (
            build_hash_sequence(block["text"])[0]
            for block in split_batches(batches, "text")
        )
        for words, counts in _runs(
            (np.unique(seq[seq > 0], return_counts=True) for seq in sequences), added
        ):
            candidate_idx = np.flatnonzero(counts >= MIN_COMMON_COUNT)
            groups = _group_by_shard(self._owners(words[candidate_idx]), candidate_idx)
            yield _to_record_batch(
                [
                    {"shard": shard, **pack_sorted(words[idx], counts[idx])}
                    for shard, idx in groups
                ],
                _SHARD_FIELDS,
            )

    def count_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial bigram counts for each run of texts, one row per shard."""
        bigrams = (
            self.pairs_of(block["text"])[0] for block in split_batches(batches, "text")
        )
        for run in _runs(bigrams, self._counted):
            yield _to_record_batch(self.deal(*run), _SHARD_FIELDS)

    def merge_runs(
        self, batches: Iterator[pa.RecordBatch], min_count: int, frequent: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge one shard's partial counts into its model rows.

        The first row holds bigram counts of at least ``min_count``, the top ``frequent`` common-word bigrams, and a
        ``tally`` of rare-word count-of-counts and common-word statistics. The other rows have a null ``rare`` and hold
        rare words with their statistics: all words this shard owns, plus replicas for any shard that stores a bigram
        ending in one of them.
        """
        shard, (pairs, counts) = _merge_shard_counts(
            batches, self.unpack_pairs, self._added
        )
        if shard is None:
            return
        numbering = Numbering.of(self.common, pairs)
        shard_ids = self.homes(pairs)
        is_stored = counts >= min_count
        (first, second), (owns_first, owns_second) = (
            numbering.numbers(pairs),
            shard_ids == shard,
        )
        word_stats = compute_word_stats(
            numbering.size, first[owns_first], counts[owns_first], second[owns_second]
        )
        common_stats, rare_stats = np.hsplit(word_stats, [self.common])
        common_pair_idx = np.flatnonzero((pairs < HASH_SPACE_SIZE).all(axis=0))
        top_idx = np.sort(
            common_pair_idx[np.argsort(-counts[common_pair_idx])[:frequent]]
        )
        merged_row = {
            "shard": shard,
            **self._pack_pairs(pairs.compress(is_stored, axis=1), counts[is_stored]),
            "frequent": pack_sorted(numbering.keys(pairs[:, top_idx]), counts[top_idx]),
            "tally": pack_array(
                np.append(compute_count_of_counts(rare_stats), common_stats)
            ),
        }
        needs_replica = is_stored & ~owns_first
        groups = [
            (shard, np.flatnonzero(rare_stats.any(axis=0))),
            *_group_by_shard(
                shard_ids[0][needs_replica], second[needs_replica] - self.common
            ),
        ]
        word_rows = [
            {"shard": target, **pack_sorted(numbering.rare[idx], rare_stats[:, idx])}
            for target, idx in groups
        ]
        yield _to_record_batch(
            [merged_row, *word_rows],
            [
                *_SHARD_FIELDS,
                ("frequent", pa.struct(_KEY_VALUE_FIELDS)),
                ("tally", pa.binary()),
            ],
        )

    def deal(self, pairs: np.ndarray, values: np.ndarray) -> list[dict]:
        """Partition sorted pairs and their values into one row per target shard."""
        first_shards, second_shards = self.homes(pairs)
        cross_shard_idx = np.flatnonzero(first_shards != second_shards)
        groups = _group_by_shard(
            np.append(first_shards, second_shards[cross_shard_idx]),
            np.append(np.arange(len(values)), cross_shard_idx),
        )
        return [
            {"shard": shard, **self._pack_pairs(pairs.take(idx, axis=1), values[idx])}
            for shard, idx in groups
        ]

    def unpack_pairs(self, row: dict) -> Counts:
        """Deserialize a row into its sorted pairs and their values."""
        first, payload = unpack_sorted(row)
        second, values = np.split(payload, 2)
        remainders = self._remainders(row["shard"] + self._offsets(first))
        second = np.where(
            np.maximum(first, second) < self.common,
            second * self.count + remainders,
            second,
        )
        return (
            Numbering(self.common, np.cumsum(unpack(row["rare"]))).codes(
                np.array([first, second])
            ),
            values.copy(),
        )

    @cached_property
    def _common_words(self) -> pd.Index:
        return pd.Index(self.ranks[0])

    def _pack_pairs(self, pairs: np.ndarray, values: np.ndarray) -> dict[str, bytes]:
        numbering = Numbering.of(self.common, pairs)
        first, second = numbering.numbers(pairs)
        second = np.where(
            np.maximum(first, second) < self.common, second // self.count, second
        )
        return {
            "rare": pack_array(np.diff(numbering.rare, prepend=0)),
            **pack_sorted(first, np.array([second, values])),
        }

    def _counted(self, parts: list[np.ndarray]) -> Counts:
        numbering = Numbering.of(self.common, *parts)
        keys = np.concatenate([np.zeros(0, np.int64), *map(numbering.keys, parts)])
        keys, counts = np.unique(keys, return_counts=True)
        return numbering.pairs(keys), counts

    def _added(self, parts: list[Counts]) -> Counts:
        numbering = Numbering.of(self.common, *(pairs for pairs, _ in parts))
        keys, counts = added((numbering.keys(pairs), counts) for pairs, counts in parts)
        return numbering.pairs(keys), counts

    def _offsets(self, codes: np.ndarray) -> np.ndarray:
        return (hash_pairs(codes.view(np.uint64), np.uint64(0)) >> 2).view(np.int64)

    def _remainders(self, values: np.ndarray) -> np.ndarray:
        # NumPy vectorizes division by a scalar, but not modulo.
        return values - values // self.count * self.count

    def _owners(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes - HASH_SPACE_SIZE) // -(-HASH_SPACE_SIZE // self.count)


@dataclass(frozen=True)
class Scorer:
    """Scores texts against the sharded model. Every task holds the common-word ``weights`` and ``frequent`` bigrams."""

    shards: NgramSharder
    smoothing: Smoothing
    weights: np.ndarray
    frequent: Counts

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each run's frequent bigrams locally and emit shard lookup requests, with text indices, for the rest.

        One extra row carries the run's ``roster``: the passthrough columns and partial sums of its texts.
        """
        for run_idx, (partials, lookups) in enumerate(self._scored_runs(batches)):
            run_id = TaskContext.get().partitionId() << 32 | run_idx
            first_ids = Numbering.of(self.shards.common, lookups[0]).numbers(lookups[0])
            lookups = lookups.take(
                np.sort(first_ids << 32 | np.arange(len(first_ids))) & (1 << 32) - 1,
                axis=1,
            )
            requests = [
                {**row, "run": run_id}
                for row in self.shards.deal(lookups[:2], lookups[2])
            ]
            partials_row = {"shard": hash((run_id,)) % self.shards.count, "run": run_id}
            rows = _to_record_batch(
                [*requests, partials_row], [*_SHARD_FIELDS, ("run", pa.int64())]
            )
            offsets = np.append(np.zeros(len(rows), np.int64), len(partials))
            yield rows.append_column("roster", to_list_array(partials, offsets))

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each lookup request with its per-text partial sums. The shard's model rows must arrive first."""
        model, handler = [], None
        for batch in batches:
            yield batch.filter(batch["keys"].is_null())
            responses = []
            for row in _iter_rows([batch.filter(batch["keys"].is_valid())]):
                if row["run"] is None:
                    model.append(row)
                    continue
                handler = handler or self._replier(model)
                responses.append({**row, "rare": None, **pack_sorted(*handler(row))})
            yield _to_record_batch(responses, batch.schema)

    def _replier(self, model: list[dict]) -> Callable[[dict], Counts]:
        """Build a handler from a shard's model rows that maps a lookup request to text indices and partial sums."""
        rare_stats = [unpack_sorted(row) for row in model if row["rare"] is None]
        bigram_counts = [
            self.shards.unpack_pairs(row) for row in model if row["rare"] is not None
        ]
        numbering = Numbering.of(
            self.shards.common, *(codes for codes, _ in rare_stats + bigram_counts)
        )
        table = added(
            (numbering.keys(pairs), counts) for pairs, counts in bigram_counts
        )
        weights = np.pad(self.weights, [(0, 0), (0, len(numbering.rare))])
        for words, stats in rare_stats:
            weights[:, numbering.numbers(words)] = self.smoothing.weights(
                stats.reshape(WORD_STATS_ROWS, -1)
            )[:, :-1]

        def handle_request(request: dict) -> Counts:
            pairs, text_idx = self.shards.unpack_pairs(request)
            word_ids = numbering.numbers(pairs)
            is_local = self.shards.homes(pairs) == request["shard"]
            counts = lookup_counts(table, encode_bigram_keys(word_ids))
            metrics = (
                self.smoothing.word_surprisal(weights, word_ids[1])
                * (is_local[1] & (pairs[1] >= HASH_SPACE_SIZE)),
                (self.smoothing.surprisal(weights, word_ids, counts) * is_local).sum(
                    axis=0
                ),
                (counts <= self.smoothing.left_out) & is_local[0],
            )
            unique_text_idx, inverse = np.unique(text_idx, return_inverse=True)
            return unique_text_idx, np.array(
                [np.bincount(inverse, metric) for metric in metrics]
            )

        return handle_request

    def _scored_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each run's partially scored texts, and its non-frequent pairs with a third row of text indices."""
        numbering = Numbering.of(self.shards.common)
        smoothing = self.smoothing
        word_surprisals = np.append(
            smoothing.word_surprisal(self.weights, np.arange(numbering.size)), 0
        )
        partials, lookups = [], []
        for block in split_batches(batches, "text"):
            pairs, offsets = self.shards.pairs_of(block["text"])
            word_ids = numbering.numbers(pairs)
            keys = encode_bigram_keys(word_ids)
            order = np.argsort(keys)
            counts = np.zeros(len(keys), np.int64)
            counts[order] = lookup_counts(self.frequent, keys[order])
            hit_idx = np.flatnonzero(counts)
            surprisals = smoothing.surprisal(
                self.weights, word_ids.take(hit_idx, axis=1), counts[hit_idx]
            ).sum(axis=0)
            hit_offsets = np.searchsorted(hit_idx, offsets)
            metrics = {
                "bigrams": np.diff(offsets),
                "word_surprisal": sum_segments(word_surprisals[word_ids[1]], offsets),
                "surprisal": sum_segments(surprisals, hit_offsets),
                "unseen": sum_segments(
                    counts[hit_idx] <= smoothing.left_out, hit_offsets
                ),
            }
            lookups.append(
                np.vstack(
                    [pairs, get_parent_indices(offsets) + sum(map(len, partials))]
                ).compress(counts == 0, axis=1)
            )
            partial_sums = pa.record_batch(metrics).to_struct_array()
            partials.append(
                pa.StructArray.from_arrays(
                    [block["row"], partial_sums], ["row", "sums"]
                )
            )
            if (
                sum(part.shape[1] for part in lookups) >= RUN_KEYS
                or sum(map(len, partials)) >= TEXTS_PER_CHUNK
            ):
                yield _concat_and_clear(partials, pa.concat_arrays), _concat_and_clear(
                    lookups, np.hstack
                )
        if partials:
            yield _concat_and_clear(partials, pa.concat_arrays), _concat_and_clear(
                lookups, np.hstack
            )


def choose_words(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's most frequent candidate words with their counts, limited to ``most`` words."""
    _, (words, counts) = _merge_shard_counts(batches, unpack_sorted, added)
    top_idx = np.sort(np.argsort(-counts)[:most])
    yield _to_record_batch(
        [pack_sorted(words[top_idx], counts[top_idx])], _KEY_VALUE_FIELDS
    )


def add_tallies(rows: pa.Table) -> pa.Table:
    """Sum the ``tally`` arrays of a group of shards into a single row."""
    return rows.select(["shard"])[:1].append_column(
        "tally", [[pack_array(sum(map(unpack, rows["tally"].to_pylist())))]]
    )


def settle(run: pa.Table) -> pa.Table:
    """Add the shard responses to a run's partial sums and compute each text's perplexities and novelty."""
    partials = pa.Table.from_struct_array(run["roster"].combine_chunks().flatten())
    n_bigrams, *totals = (field.to_numpy() for field in partials["sums"].flatten())
    totals = np.array(totals)
    for response in _iter_rows(run.select(["keys", "values"]).drop_null().to_batches()):
        text_idx, values = unpack_sorted(response)
        totals[:, text_idx] += values.reshape(3, -1)
    word_surprisal, surprisal, n_unseen = totals
    scores = {
        "perplexity": np.exp(surprisal / n_bigrams / UNITS_PER_NAT),
        "word_perplexity": np.exp(word_surprisal / n_bigrams / UNITS_PER_NAT),
        "novelty": n_unseen / n_bigrams,
    }
    return pa.table({"row": partials["row"], **scores})


def _runs(
    parts: Iterable[Counts | np.ndarray], aggregate: Callable[[list], Counts]
) -> Iterator[Counts]:
    """Buffer consecutive parts into runs of about ``RUN_KEYS`` counts or pairs, and yield each run's aggregate."""
    run = []
    for part in parts:
        run.append(part)
        if sum(len(buffered[1]) for buffered in run) >= RUN_KEYS:
            yield _concat_and_clear(run, aggregate)
    yield _concat_and_clear(run, aggregate)


def _merge_shard_counts(
    batches: Iterator[pa.RecordBatch],
    deserialize: Callable[[dict], Counts],
    aggregate: Callable[[list[Counts]], Counts],
) -> tuple[int | None, Counts]:
    """Return the rows' shard ID (``None`` if there are no rows) and their merged counts."""
    shard, parts, n_buffered = None, [], 0
    for row in _iter_rows(batches):
        parts.append(deserialize(row))
        shard = row["shard"]
        n_buffered = n_buffered + len(parts[-1][1])
        if n_buffered >= RUN_KEYS:
            parts, n_buffered = [aggregate(parts)], 0
    return shard, aggregate(parts)


def _concat_and_clear(parts: list, combine: Callable[[list], _Whole]) -> _Whole:
    """Combine the parts and clear the list, so a run is not held in memory twice while it is partitioned."""
    combined = combine(parts)
    parts.clear()
    return combined


def _group_by_shard(
    shard_ids: np.ndarray, indices: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Return each shard ID with its sorted, deduplicated indices, ordered by shard."""
    composite_keys = np.sort(shard_ids << 32 | indices)
    composite_keys = composite_keys[mark_run_starts(composite_keys)]
    shard_ids, indices = composite_keys >> 32, composite_keys & (1 << 32) - 1
    ranges = pairwise([*np.flatnonzero(mark_run_starts(shard_ids)), len(indices)])
    return [(shard_ids[start], indices[start:end]) for start, end in ranges]


def _to_record_batch(rows: list[dict], fields: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
