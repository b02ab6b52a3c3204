"""Vectorized byte-pair encoding (BPE) of pre-tokens stored in ragged arrays."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from wakeline.llm.kernels.pretokens import mark_pretoken_starts
from wakeline.llm.kernels.ragged import (
    lengths_to_offsets,
    unflatten_strings,
    mark_run_starts,
    flatten_strings,
    concat_ranges,
    sum_segments,
)

NO_RANK = np.iinfo(np.int32).max
NO_SYMBOL = -1


class BpeVocabulary:
    """A byte-level BPE vocabulary. ``tokens`` and ``specials`` map bytes to ids; ``merges`` is ordered by rank."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[bytes, int],
    ) -> None:
        self.specials = dict(specials)
        self.byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )
        self.merged_ids = np.array(
            [tokens[left + right] for left, right in merges], np.int32
        )
        pair_keys = np.array(
            [tokens[left] << 32 | tokens[right] for left, right in merges], np.int64
        )
        self.pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.argsort(pair_keys), NO_RANK).astype(np.int32)
        self.joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self.joinable[left[-1], right[0]] = True
        id_to_token = {
            token_id: token for token, token_id in [*tokens.items(), *specials.items()]
        }
        self.spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def encode_pieces(
        self, data: bytes, pretoken_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens in ``data``, returning flat token ids and each pre-token's offsets into them."""
        indices, ids, id_offsets = self._encode_distinct(data, pretoken_offsets)
        counts = np.diff(id_offsets)[indices]
        return ids[concat_ranges(id_offsets[indices], counts)], lengths_to_offsets(
            counts
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning flat token ids and each text's offsets into them."""
        data, pretoken_offsets, text_offsets = self._split(texts)
        ids, id_offsets = self.encode_pieces(data, pretoken_offsets)
        return ids, id_offsets[text_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, pretoken_offsets, text_offsets = self._split(texts)
        indices, _, id_offsets = self._encode_distinct(data, pretoken_offsets)
        return sum_segments(np.diff(id_offsets)[indices], text_offsets)

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Decode ids to concatenated bytes and per-token offsets. Unknown ids decode to empty bytes."""
        unknown_id = len(self.spellings) - 1
        return flatten_strings(
            self.spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )

    def _split(self, texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
        data, offsets = flatten_strings(texts)
        pretoken_offsets = np.append(
            np.flatnonzero(mark_pretoken_starts(data, offsets, self.specials)),
            len(data),
        )
        return data, pretoken_offsets, np.searchsorted(pretoken_offsets, offsets)

    def _encode_distinct(
        self, data: bytes, pretoken_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate and encode pre-tokens. Return their dictionary indices and the dictionary's ids and offsets."""
        dict_array = unflatten_strings(data, pretoken_offsets).dictionary_encode()
        distinct_data, offsets = flatten_strings(dict_array.dictionary)
        raw_bytes = np.frombuffer(distinct_data, np.uint8)
        # Split between bytes that no merge rule can join, since shorter sequences need fewer iterations.
        is_last = np.ones(len(raw_bytes), bool)
        is_last[:-1] = ~self.joinable[raw_bytes[:-1], raw_bytes[1:]]
        is_last[offsets[1:] - 1] = True
        symbols = self._merge(self.byte_ids[raw_bytes], is_last)
        for special, token_id in self.specials.items():
            if (index := dict_array.dictionary.index(special).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = [token_id] + [
                    NO_SYMBOL
                ] * (len(special) - 1)
        is_token = symbols != NO_SYMBOL
        return (
            dict_array.indices.to_numpy(),
            symbols[is_token],
            lengths_to_offsets(is_token)[offsets],
        )

    def _merge(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each position, or ``NO_SYMBOL``.

        ``is_last`` marks the end of each sequence. In each iteration, every sequence merges all occurrences of its
        lowest-ranked pair. Sequences with nothing left to merge are dropped from the working set.
        """
        result = symbols.copy()
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, is_last, positions)
        while len(symbols):
            starts = np.flatnonzero(np.roll(is_last, 1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            active = min_ranks != NO_RANK
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            result[positions[merge_indices]] = symbols[merge_indices] = self.merged_ids[
                ranks[merge_indices]
            ]
            result[positions[merge_indices + 1]] = NO_SYMBOL
            is_last[merge_indices], active[merge_indices + 1] = (
                is_last[merge_indices + 1],
                False,
            )
            symbols = symbols[active]
            ranks = ranks[active]
            is_last = is_last[active]
            positions = positions[active]
            compacted_indices = np.cumsum(active)[merge_indices] - 1
            for changed in (compacted_indices - 1, compacted_indices):
                ranks[changed] = self._ranks(symbols, is_last, changed)
        return result

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        pair_keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            (self.pairs[indices] == pair_keys) & ~is_last[positions],
            self.pair_ranks[indices],
            NO_RANK,
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left, so merges do not overlap."""
    run_start = np.maximum.accumulate(
        positions * mark_run_starts(positions - np.arange(len(positions)))
    )
    return positions[(positions - run_start) % 2 == 0]
