"""Cover trees over unit vectors, with a dual-tree search for all pairs within a radius.

A node's children form a net of its points at a power-of-two radius that at least halves at each
level. They include the node's own centre (nesting), are more than that radius apart (separation),
and every point is within that radius of its assigned child (covering). See Beygelzimer, Kakade and
Langford, 2006. Distances are Euclidean and are computed in batches by matrix multiplication.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from orderlake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# A distance computed from a dot product can be off by the square root of the rounding error.
ROUNDING_TOLERANCE = 1e-6

_LEAF_SIZE = 4
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class CoverTree:
    """A cover tree storing each node's centre, covering radius and children in breadth-first order.

    The children of node ``i`` are ``range(child_offsets[i], child_offsets[i + 1])``. Every point
    has exactly one leaf.
    """

    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, extents: np.ndarray | None = None) -> Self:
        """Build a tree from one or more points, treated as balls with radii ``extents`` if given."""
        extents = np.zeros(len(points)) if extents is None else extents
        centres, radii, n_children = [], [], []
        queue = deque([np.arange(len(points))])
        while queue:
            members = queue.popleft()
            radius, children = extents[members[0]], []
            if len(members) > 1:
                distances = cosines_to_distances(points[members] @ points[members[0]])
                radius = (distances + extents[members]).max()
                children = _split_node(points, members, distances.max())
            centres.append(members[0])
            radii.append(radius)
            n_children.append(len(children))
            queue.extend(children)
        return cls(
            points,
            np.array(centres),
            np.array(radii),
            1 + lengths_to_offsets(np.array(n_children)),
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.child_offsets[nodes] == self.child_offsets[nodes + 1]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of each node, or the node itself if it is a leaf."""
        first_child = self.child_offsets[nodes]
        n_children = self.child_offsets[nodes + 1] - first_child
        return concat_ranges(
            np.where(n_children > 0, first_child, nodes), np.maximum(n_children, 1)
        )


def cosines_to_distances(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def find_pairs_within_radius(
    left: CoverTree, right: CoverTree, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left point, right point, cosine) batches, with each pair within ``radius`` exactly once.

    Both trees are traversed together, one block of nodes at a time. A node is pruned from its block
    when its covering ball is farther than ``radius`` from every ball on the other side.
    """
    root = np.zeros(1, np.int64)
    blocks = [(root, root)]
    while blocks:
        left_nodes, right_nodes = blocks.pop()
        left_is_leaf = left.is_leaf(left_nodes)
        right_is_leaf = right.is_leaf(right_nodes)
        a, b, cosines = _filter_node_pairs(
            left, left_nodes[left_is_leaf], right, right_nodes[right_is_leaf], radius
        )
        if len(a):
            yield left.centres[a], right.centres[b], cosines
        for a, b in (
            (left_nodes[~left_is_leaf], right_nodes),
            (left_nodes[left_is_leaf], right_nodes[~right_is_leaf]),
        ):
            a, b, _ = _filter_node_pairs(left, a, right, b, radius)
            a, b = (
                tree.descend(np.flatnonzero(np.bincount(nodes)))
                for tree, nodes in ((left, a), (right, b))
            )
            blocks += [
                (a[start : start + _BLOCK_SIZE], b)
                for start in range(0, len(a), _BLOCK_SIZE)
            ]


def _filter_node_pairs(
    left: CoverTree,
    left_nodes: np.ndarray,
    right: CoverTree,
    right_nodes: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return node pairs whose covering balls are within ``radius``, and their centres' cosines."""
    cosines = (
        left.points[left.centres[left_nodes]]
        @ right.points[right.centres[right_nodes]].T
    )
    search_radii = left.radii[left_nodes] + radius + ROUNDING_TOLERANCE
    max_distances = search_radii + right.radii[right_nodes].max(initial=0)
    a, b = np.divmod(
        np.flatnonzero(cosines >= (1 - max_distances**2 / 2)[:, None]),
        max(len(right_nodes), 1),
    )
    cosines = cosines[a, b]
    in_range = (
        cosines_to_distances(cosines) <= search_radii[a] + right.radii[right_nodes[b]]
    )
    return left_nodes[a[in_range]], right_nodes[b[in_range]], cosines[in_range]


def _split_node(
    points: np.ndarray, members: np.ndarray, max_distance: float
) -> list[np.ndarray]:
    """Return each child's members, centre first, at the next level with more than one child."""
    if len(members) <= _LEAF_SIZE or max_distance < 100 * ROUNDING_TOLERANCE:
        return list(members[:, None])
    assignments = _assign_to_centres(
        points[members], 2 ** np.floor(np.log2(max_distance - ROUNDING_TOLERANCE))
    )
    order = np.argsort(assignments, kind="stable")
    return np.split(
        members[order], np.flatnonzero(run_start_mask(assignments[order]))[1:]
    )


def _assign_to_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, or make it a new centre."""
    assignments = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        in_range = (
            points[uncovered[:_BLOCK_SIZE]] @ points[uncovered].T >= 1 - radius**2 / 2
        )
        is_centre = np.ones(len(in_range), bool)
        for row in range(len(in_range)):
            if is_centre[row]:
                is_centre[row + 1 :] &= ~in_range[row, row + 1 : len(in_range)]
        centres = uncovered[:_BLOCK_SIZE][is_centre]
        in_range = in_range[is_centre]
        is_covered = in_range.any(axis=0)
        assignments[uncovered[is_covered]] = centres[
            in_range[:, is_covered].argmax(axis=0)
        ]
        uncovered = uncovered[~is_covered]
    return assignments
