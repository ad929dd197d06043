"""An R-tree over count vectors that generates candidates for set similarity search.

Elements are hashed into buckets, and each set is represented by its per-bucket counts. The overlap
of two sets is at most the sum of their element-wise minimum counts. No vector in a bounding box
exceeds its upper corner, so the same sum against that corner bounds a query's overlap with every
set in the box (Zhang, Wu, Wang and Xing, 2020).
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from orderlake.llm.arrays import run_indices, concat_ranges

_FAN_OUT = 8
_CHUNK_CELLS = 1 << 18


@dataclass(frozen=True)
class _Level:
    """The upper corner and minimum set size of each bounding box in one tree level."""

    corners: np.ndarray
    least_sizes: np.ndarray


class CountRTree:
    """A bulk-loaded R-tree. The children of box ``i`` start at ``i * _FAN_OUT`` in the next level.

    ``sizes`` holds the full set sizes. ``points`` may omit elements that occur in only one set.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        self._levels = [_Level(points[self._order], sizes[self._order])]
        while len((top := self._levels[0]).corners) > 1:
            starts = np.arange(0, len(top.corners), _FAN_OUT)
            corners = np.maximum.reduceat(top.corners, starts)
            self._levels.insert(
                0, _Level(corners, np.minimum.reduceat(top.least_sizes, starts))
            )

    def search(
        self, queries: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) indices whose Jaccard similarity may meet the threshold."""
        query_idx = np.arange(len(queries))
        box_idx = np.zeros(len(queries), np.int64)
        for level in self._levels:
            n_children = np.minimum(len(level.corners) - box_idx * _FAN_OUT, _FAN_OUT)
            query_idx = np.repeat(query_idx, n_children)
            box_idx = concat_ranges(box_idx * _FAN_OUT, n_children)
            max_overlap = pair_sums(
                np.minimum, queries, query_idx, level.corners, box_idx
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap, sizes[query_idx] + level.least_sizes[box_idx], threshold
            )
            query_idx = query_idx[is_candidate]
            box_idx = box_idx[is_candidate]
        return query_idx, self._order[box_idx]


def build_count_vectors(
    hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Build one count vector per set from the concatenated element hashes of all sets."""
    flat_idx = run_indices(counts) * n_buckets + (hashes % np.uint64(n_buckets)).view(
        np.int64
    )
    return (
        np.bincount(flat_idx, minlength=len(counts) * n_buckets)
        .astype(np.int32)
        .reshape(-1, n_buckets)
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity meets the threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


def pair_sums(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    left_rows: np.ndarray,
    right: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Apply ``combine`` to each row pair and sum across columns, in chunks to bound memory."""
    sums = np.empty(len(left_rows), np.int64)
    chunk_size = max(_CHUNK_CELLS // left.shape[1], 1)
    for start in range(0, len(sums), chunk_size):
        chunk = slice(start, start + chunk_size)
        sums[chunk] = combine(left[left_rows[chunk]], right[right_rows[chunk]]).sum(
            axis=1
        )
    return sums


def _packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by bisecting the highest-variance dimension at box boundaries."""
    if len(rows) <= _FAN_OUT:
        return rows
    rows = rows[
        np.argsort(points[rows, points[rows].var(axis=0).argmax()], kind="stable")
    ]
    split_idx = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, part) for part in (rows[:split_idx], rows[split_idx:])]
    )
