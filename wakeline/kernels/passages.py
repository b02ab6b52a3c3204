"""Find the best-matching passage for each gap with an exact branch-and-bound search.

A *pass* is a track's samples from one visit to a grid cell. A *passage* runs from one sample to a later one on the same
track, and its *route* is the pair of their cells. Each route's passages are sorted so that neighbours have similar
endpoints, then grouped into a bounding box hierarchy. A box is pruned if it cannot match the gap's best passage so far.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FAN_OUT = 4
PASSAGES_AT_ONCE = 1 << 19
BOXES_AT_ONCE = 1 << 16
_CURVE_BITS = 9
# Prevents rounding errors from pruning a passage that lies exactly on a bound.
_TOLERANCE_KM = 1e-6


class SearchParams(NamedTuple):
    """The Earth's radius, the sizes used to split tracks into passes, and the cost per km of endpoint error."""

    radius_km: float
    cells_per_degree: int
    visit_km: float
    miss_cost: float


def find_best_passages(
    gaps: pa.Table, passes: pa.Table, measures: SearchParams
) -> pa.Table:
    """Return each matched gap's key and its best passage's ``cost``, vessel (``other``), ``start`` and ``end``.

    ``start`` and ``end`` are the samples in their passes nearest to the gap's endpoints, and lie in its ``start_cells``
    and ``end_cells``. The passage is at most ``longest_km`` long, with a total endpoint error of at most ``miss_km``.
    """
    tracks = _TrackIndex(passes, measures)
    search = _PassageSearch(gaps, tracks, measures)
    gap, route, routes = tracks.routes(
        *(_flatten(gaps[f"{side}_cells"]).to_numpy() for side in ("start", "end"))
    )
    max_lengths = np.zeros(routes.shape[1])
    np.maximum.at(max_lengths, route, search.longest[gap])
    for passage_routes, passages in tracks.passages(routes, max_lengths):
        batch = slice(
            *np.searchsorted(route, [passage_routes[0], passage_routes[-1] + 1])
        )
        queries = np.array(
            [
                gap[batch],
                *np.searchsorted(passage_routes, [route[batch], route[batch] + 1]),
            ]
        )
        search.among(passages, queries[:, queries[1] < queries[2]])
    matched = np.flatnonzero(np.isfinite(search.cost))
    start, end = search.best[:, matched]
    gap_keys = gaps.select(["mmsi", "start_time"]).take(matched)
    columns = [
        *gap_keys.columns,
        search.cost[matched],
        tracks.vessel[start],
        *map(tracks.samples.take, (start, end)),
    ]
    return pa.table(columns, [*gap_keys.column_names, "cost", "other", "start", "end"])


class _TrackIndex:
    """Index of passes sorted by cell, track and visit, with their samples in flat arrays."""

    def __init__(self, passes: pa.Table, measures: SearchParams) -> None:
        sort_keys = ("cell", "other", "segment_no", "visit")
        passes = passes.sort_by([(name, "ascending") for name in sort_keys])
        cell, vessel, segment, self.visit = (
            passes[name].to_numpy() for name in sort_keys
        )
        self.cells, cell, self.traffic = np.unique(
            cell, return_inverse=True, return_counts=True
        )
        self.visits = self.visit.max(initial=0) + 1
        self.visit_km = measures.visit_km
        track = _ranks(_ranks(vessel) * len(cell) + _ranks(segment))
        self.cell_span = (track.max(initial=0) + 1) * self.visits
        self.keys = cell * self.cell_span + track * self.visits + self.visit

        sizes = passes["samples"].combine_chunks().value_lengths().to_numpy()
        self.samples = _flatten(passes["samples"])
        self.bounds = np.append(0, np.cumsum(sizes))
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.vessel = np.repeat(vessel, sizes)
        fields = ("log_km", "fix_time", "longitude", "latitude")
        self.log, self.time, *position = (
            self.samples.field(name).to_numpy(False) for name in fields
        )
        self.position = np.array(position)
        self.space = _to_cartesian(self.position, measures.radius_km)
        x, y = (
            (self.position + [[180], [90]])
            * measures.cells_per_degree
            % 1
            * 2**_CURVE_BITS
        ).astype(np.int64)
        # Z-order code within the cell, spaced out so the bits of a passage's other endpoint can be interleaved.
        self.curve = sum(
            ((x >> bit & 1) << 1 | y >> bit & 1) << 4 * bit
            for bit in range(_CURVE_BITS)
        )

    def routes(
        self, start_cells: np.ndarray, end_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given four cells per gap endpoint, return gap and route indices sorted by route, and each route's cells."""
        cell_pairs = np.reshape(
            np.broadcast_arrays(
                start_cells.reshape(-1, 4, 1), end_cells.reshape(-1, 1, 4)
            ),
            (2, -1),
        )
        visited_pairs = np.flatnonzero(np.isin(cell_pairs, self.cells).all(axis=0))
        start, end = np.searchsorted(self.cells, cell_pairs[:, visited_pairs])
        routes, route = np.unique(start << 32 | end, return_inverse=True)
        order = np.argsort(route)
        return (
            visited_pairs[order] // 16,
            route[order],
            np.array(np.divmod(routes, 1 << 32)),
        )

    def passages(
        self, routes: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted batches of (route indices, sample pairs) for all passages within their route's length limit."""
        for linked_routes, sample_ranges in self._linked(routes, max_lengths):
            for batch in _split_by_weight(
                (sample_ranges[:, 1] - sample_ranges[:, 0]).prod(axis=0),
                PASSAGES_AT_ONCE,
            ):
                link, start = _expand_ranges(*sample_ranges[0][:, batch])
                range_idx, end = _expand_ranges(
                    *sample_ranges[1][:, batch].take(link, axis=1)
                )
                route = linked_routes[batch][link[range_idx]]
                start = start[range_idx]
                length = self.log[end] - self.log[start]
                valid = np.flatnonzero((length > 0) & (length <= max_lengths[route]))
                if len(valid):
                    route = route[valid]
                    start = start[valid]
                    end = end[valid]
                    order = np.argsort(
                        route << 4 * _CURVE_BITS
                        | self.curve[start] << 2
                        | self.curve[end]
                    )
                    yield route[order], np.array([start[order], end[order]])

    def _linked(
        self, routes: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each pass in a route's lower-traffic cell, yield the route and the track's start and end sample ranges."""
        is_forward = self.traffic[routes[0]] <= self.traffic[routes[1]]
        sparse_cell, dense_cell = np.where(is_forward, routes, routes[::-1])
        max_visit_offset = (max_lengths // self.visit_km).astype(np.int64) + 1
        cell_offsets = np.append(0, np.cumsum(self.traffic))
        for batch in _split_by_weight(self.traffic[sparse_cell], PASSAGES_AT_ONCE):
            route, pass_idx = _expand_ranges(
                cell_offsets[sparse_cell[batch]], cell_offsets[sparse_cell[batch] + 1]
            )
            route += batch.start
            probe_keys = (
                self.keys[pass_idx] + (dense_cell - sparse_cell)[route] * self.cell_span
            )
            lookback = np.minimum(
                (max_visit_offset * ~is_forward)[route], self.visit[pass_idx]
            )
            lookahead = np.minimum(
                (max_visit_offset * is_forward)[route] + 1,
                self.visits - self.visit[pass_idx],
            )
            match_ranges = np.searchsorted(
                self.keys, [probe_keys - lookback, probe_keys + lookahead]
            )
            has_match = match_ranges[0] < match_ranges[1]
            sample_ranges = self.bounds[
                np.array(
                    [
                        [pass_idx[has_match], pass_idx[has_match] + 1],
                        match_ranges[:, has_match],
                    ]
                )
            ]
            yield route[has_match], np.where(
                is_forward[route[has_match]], sample_ranges, sample_ranges[::-1]
            )


class _PassageSearch:
    """Search state that tracks the ``best`` passage so far and its ``cost`` for each gap."""

    def __init__(
        self, gaps: pa.Table, tracks: _TrackIndex, measures: SearchParams
    ) -> None:
        self.tracks = tracks
        self.radius_km = measures.radius_km
        self.miss_cost = measures.miss_cost
        self.vessel, self.longest, self.miss = (
            gaps[name].to_numpy() for name in ("mmsi", "longest_km", "miss_km")
        )
        axes = ("longitude", "latitude")
        self.ends = [
            np.array([gaps[f"{side}_{axis}"].to_numpy() for axis in axes])
            for side in ("start", "end")
        ]
        self.space = np.vstack(
            [_to_cartesian(endpoint, self.radius_km) for endpoint in self.ends]
        )
        self.cost = np.full(len(gaps), np.inf)
        self.best = np.zeros((2, len(gaps)), np.int64)

    def among(self, passages: np.ndarray, queries: np.ndarray) -> None:
        """Search sorted passages. ``queries`` has three rows: gap index, and start and end offsets of one of its routes."""
        tracks, (start, end) = self.tracks, passages
        coords = np.vstack(
            [tracks.space.take(start, axis=1), tracks.space.take(end, axis=1)]
        )
        levels = [
            (
                coords,
                coords,
                tracks.vessel[start],
                tracks.vessel[start],
                tracks.log[end] - tracks.log[start],
            )
        ]
        reducers = (np.minimum, np.maximum, np.minimum, np.maximum, np.minimum)
        while len(levels[-1][-1]) > 1:
            levels.append(tuple(map(_reduce_blocks, levels[-1], reducers)))
        self._open(passages, levels, queries, np.zeros(queries.shape[1], np.int64))

    def _open(
        self,
        passages: np.ndarray,
        levels: list[tuple],
        queries: np.ndarray,
        box: np.ndarray,
    ) -> None:
        """Evaluate one passage per candidate box on the last level, then recurse into boxes that cannot be pruned."""
        low, high, min_vessel, max_vessel, length = (
            bound.take(box, axis=-1) for bound in levels[-1]
        )
        gap = queries[0]
        box_size = FAN_OUT ** (len(levels) - 1)
        endpoints = self.space.take(gap, axis=1)
        # A chord is never longer than its arc, so this is a lower bound on the endpoint error.
        error_km = (
            np.linalg.norm(
                (endpoints - endpoints.clip(low, high)).reshape(2, 3, -1), axis=1
            ).sum(axis=0)
            - _TOLERANCE_KM
        )
        min_cost = length + self.miss_cost * error_km
        has_other_vessel = (min_vessel != self.vessel[gap]) | (
            max_vessel != self.vessel[gap]
        )
        first = np.maximum(box * box_size, queries[1])
        last = np.minimum((box + 1) * box_size, queries[2]) - 1
        active = np.flatnonzero(
            has_other_vessel & self._promising(gap, length, error_km)
        )
        self._try(gap[active], passages.take((first + last)[active] // 2, axis=1))
        if box_size > 1:
            active = active[min_cost[active] <= self.cost[gap[active]]]
            child_size = box_size // FAN_OUT
            active = active[np.argsort(min_cost[active] / self.longest[gap[active]])]
            for batch in np.array_split(
                active, 1 + len(active) * FAN_OUT // BOXES_AT_ONCE
            ):
                parent, child = _expand_ranges(
                    first[batch] // child_size, last[batch] // child_size + 1
                )
                self._open(
                    passages, levels[:-1], queries.take(batch[parent], axis=1), child
                )

    def _promising(
        self, gap: np.ndarray, length: np.ndarray, error_km: np.ndarray
    ) -> np.ndarray:
        within_limits = (length <= self.longest[gap]) & (error_km <= self.miss[gap])
        return within_limits & (length + self.miss_cost * error_km <= self.cost[gap])

    def _try(self, gap: np.ndarray, passages: np.ndarray) -> None:
        """Evaluate gap-passage pairs and update the best matches. Break ties by lowest vessel id, then lowest start."""
        tracks, (start, end) = self.tracks, passages
        length = tracks.log[end] - tracks.log[start]
        error_km = self._km(0, gap, start) + self._km(1, gap, end)
        valid = np.flatnonzero(
            self._promising(gap, length, error_km)
            & (tracks.vessel[start] != self.vessel[gap])
        )
        for side, sample in enumerate(passages):
            valid = valid[self._nearest(side, gap[valid], sample[valid])]
        matched_gaps = np.unique(gap[valid])
        gap = np.append(gap[valid], matched_gaps)
        cost = np.append(
            (length + self.miss_cost * error_km)[valid], self.cost[matched_gaps]
        )
        start, end = np.hstack([passages[:, valid], self.best[:, matched_gaps]])
        order = np.lexsort(
            (
                tracks.log[end],
                tracks.time[start],
                tracks.log[start],
                tracks.vessel[start],
                cost,
                gap,
            )
        )
        best_idx = order[np.searchsorted(gap[order], matched_gaps)]
        self.cost[matched_gaps], self.best[:, matched_gaps] = cost[best_idx], (
            start[best_idx],
            end[best_idx],
        )

    def _nearest(self, side: int, gap: np.ndarray, sample: np.ndarray) -> np.ndarray:
        """Check whether each sample is the nearest in its pass to the gap's endpoint. Ties go to the earliest sample."""
        tracks = self.tracks
        pass_idx = self.tracks.owner[sample]
        range_idx, candidate = _expand_ranges(
            tracks.bounds[pass_idx], tracks.bounds[pass_idx + 1]
        )
        candidate_km = self._km(side, gap[range_idx], candidate)
        sample_km = candidate_km[candidate == sample[range_idx]][range_idx]
        is_better = (candidate_km < sample_km) | (
            (candidate_km == sample_km)
            & (tracks.log[candidate] < tracks.log[sample[range_idx]])
        )
        return np.bincount(range_idx[is_better], minlength=len(sample)) == 0

    def _km(self, side: int, gap: np.ndarray, sample: np.ndarray) -> np.ndarray:
        """Return the haversine distance in km from each sample to its gap's endpoint."""
        (lon, lat), (gap_lon, gap_lat) = self.tracks.position.take(
            sample, axis=1
        ), self.ends[side].take(gap, axis=1)
        delta_lon = gap_lon - lon
        delta_lon += 360.0 * (delta_lon < -180) - 360.0 * (delta_lon >= 180)
        lon_term = (
            np.cos(np.radians(lat))
            * np.cos(np.radians(gap_lat))
            * np.sin(np.radians(delta_lon) / 2) ** 2
        )
        haversine = np.sin(np.radians(gap_lat - lat) / 2) ** 2 + lon_term
        return 2 * self.radius_km * np.arcsin(np.minimum(np.sqrt(haversine), 1.0))


def _to_cartesian(position: np.ndarray, radius_km: float) -> np.ndarray:
    lon, lat = np.radians(position)
    return radius_km * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _reduce_blocks(values: np.ndarray, fold: np.ufunc) -> np.ndarray:
    """Reduce each block of ``FAN_OUT`` values along the last axis with ``fold`` (minimum or maximum)."""
    reduced = values[..., ::FAN_OUT].copy()
    for offset in range(1, FAN_OUT):
        next_values = values[..., offset::FAN_OUT]
        acc = reduced[..., : next_values.shape[-1]]
        fold(acc, next_values, out=acc)
    return reduced


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two flat arrays: each element's range index and its value."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]


def _split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is below ``target_weight``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // target_weight, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts, len(weights)])]


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _flatten(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()
