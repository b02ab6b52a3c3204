"""The part of track thinning that runs inside tasks, on many tracks at once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def align_batches_to_groups(
    batches: Iterator[pd.DataFrame], keys: Sequence[str]
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that none ends inside a group; yields each with its groups' first rows."""
    held = None
    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True)
        ids = rows[list(keys)].to_numpy()
        starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]).any(axis=1)])
        held = rows[starts[-1] :]
        if len(starts) > 1:
            yield rows[: starts[-1]], starts[:-1]
    if held is not None and len(held):
        yield held, np.array([0])


def keep_mask(
    second: np.ndarray,
    longitude: np.ndarray,
    latitude: np.ndarray,
    starts: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Which points survive top-down splitting by time-synchronised distance (Meratnia and de By, 2004).

    ``starts`` holds each track's first index, and ``tolerance`` is an angle in radians. Every pass splits
    all spans that are still too coarse at their worst point.
    """
    keep = np.zeros(len(second), bool)
    keep[starts] = keep[starts - 1] = True
    limit = np.sin(tolerance / 2) ** 2
    pending = np.flatnonzero(~keep)
    kept = np.flatnonzero(keep)
    following = np.searchsorted(kept, pending)
    left, right = kept[following - 1], kept[following]

    while len(pending):
        share = (second[pending] - second[left]) / (second[right] - second[left])
        eastward = (longitude[right] - longitude[left] + 180) % 360 - 180
        off_east = np.radians(longitude[left] + eastward * share - longitude[pending])
        expected = np.radians(
            latitude[left] + (latitude[right] - latitude[left]) * share
        )
        actual = np.radians(latitude[pending])
        error = (
            np.sin((expected - actual) / 2) ** 2
            + np.cos(expected) * np.cos(actual) * np.sin(off_east / 2) ** 2
        )

        opens_span = np.r_[True, left[1:] != left[:-1]]
        firsts = np.flatnonzero(opens_span)
        span = np.cumsum(opens_span) - 1
        worst_error = np.maximum.reduceat(error, firsts)[span]
        worst = np.minimum.reduceat(
            np.where(error == worst_error, pending, len(keep)), firsts
        )[span]
        too_coarse = worst_error > limit
        keep[worst[too_coarse]] = True

        left = np.where(pending > worst, worst, left)
        right = np.where(pending < worst, worst, right)
        remaining = too_coarse & (pending != worst)
        pending = pending[remaining]
        left = left[remaining]
        right = right[remaining]
    return keep
