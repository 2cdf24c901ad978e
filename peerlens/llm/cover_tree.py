"""Cover trees over unit vectors, with a dual-tree traversal to find all pairs that meet a cosine threshold.

Uses chord distance, which satisfies the triangle inequality and decreases as cosine similarity increases.
See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", ICML 2006.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Well above the rounding error of a chord distance. A bound must hold by this margin to prune or accept a node pair.
MARGIN = 1e-6

# A node covers the points in ``[start, stop)``; the first point is its centre.
NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("stop", "<i4"),
        ("first_child", "<i4"),
        ("children", "<i4"),
        ("radius", "<f8"),
    ]
)

_PAIRS_PER_CHUNK = 2**17
# Above this many leaf-leaf pairs, it is faster to compare them separately, since they need no distance bounds.
_BRUTE_FORCE_MAX_PAIRS = 2**12


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """A cover tree with points ordered so that each node covers a contiguous range. Node 0 is the root."""

    points: np.ndarray
    nodes: np.ndarray

    def below(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the child ids of the given nodes, or the node's own id for a leaf."""
        nodes = self.nodes[node_ids]
        counts = np.maximum(nodes["children"], 1)
        first_ids = np.where(nodes["children"] > 0, nodes["first_child"], node_ids)
        return np.repeat(first_ids - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from one or more unit vectors, and return it with the permutation applied to them.

    A node's children cover it with balls whose radius is the next lower power of two. Their centres are more than
    that radius apart, and the first child shares its parent's centre. Levels that would not split a node are skipped.
    """
    order = np.arange(len(points))
    ranges = [(0, len(points))]
    nodes = []
    for start, stop in ranges:
        if stop - start == 1:
            nodes.append((start, stop, 0, 0, 0.0))
            continue
        members = points[order[start:stop]]
        radius = float(chord_distance(members @ members[0]).max())
        ball_ids = (
            _greedy_cover(members, 2.0 ** (math.ceil(math.log2(radius)) - 1))
            if radius > MARGIN
            else None
        )
        if ball_ids is None or not ball_ids.any():
            ball_ids = np.arange(len(members))
        order[start:stop] = order[start:stop][np.argsort(ball_ids, kind="stable")]
        stops = (start + np.cumsum(np.bincount(ball_ids))).tolist()
        nodes.append((start, stop, len(ranges), len(stops), radius))
        ranges.extend(zip([start, *stops], stops))
    return CoverTree(points[order], np.array(nodes, NODE_DTYPE)), order


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs all meet ``min_cosine``. Each matching point pair is covered exactly once.

    A node pair is pruned if its lower distance bound exceeds the threshold, and accepted in full if its upper
    bound is within it. Leaf pairs are compared directly by cosine similarity. A point matches itself.
    """
    max_distance = chord_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_ids, right_ids = stack.pop()
        left_nodes = left.nodes.take(left_ids)
        right_nodes = right.nodes.take(right_ids)
        left_is_leaf, right_is_leaf = (
            left_nodes["children"] == 0,
            right_nodes["children"] == 0,
        )
        pair_count, leaf_pairs = len(left_ids) * len(right_ids), np.count_nonzero(
            left_is_leaf
        ) * np.count_nonzero(right_is_leaf)
        if _BRUTE_FORCE_MAX_PAIRS < leaf_pairs < pair_count:
            stack.append((left_ids[~left_is_leaf], right_ids))
            stack.extend(
                (left_ids[left_is_leaf], right_ids[mask])
                for mask in (right_is_leaf, ~right_is_leaf)
            )
            continue
        if len(left_ids) > 1 and pair_count > _PAIRS_PER_CHUNK:
            stack.extend(
                (chunk, right_ids)
                for chunk in np.array_split(
                    left_ids, math.ceil(pair_count / _PAIRS_PER_CHUNK)
                )
            )
            continue
        cosines = (
            left.points[left_nodes["start"]] @ right.points[right_nodes["start"]].T
        )
        if left is right:
            cosines[left_nodes["start"][:, None] == right_nodes["start"]] = 1
        if leaf_pairs == pair_count:
            yield _select_pairs(left_ids, right_ids, cosines >= min_cosine)
            continue
        gaps = chord_distance(cosines) - max_distance
        slack = left_nodes["radius"][:, None] + (right_nodes["radius"] + MARGIN)
        is_leaf_pair = left_is_leaf[:, None] & right_is_leaf
        yield _select_pairs(
            left_ids,
            right_ids,
            np.where(is_leaf_pair, cosines >= min_cosine, gaps < -slack),
        )

        undecided = ~is_leaf_pair & (np.abs(gaps) <= slack)
        for row in np.flatnonzero(~left_is_leaf & undecided.any(axis=1)):
            stack.append(
                (left.below(left_ids[[row]]), right.below(right_ids[undecided[row]]))
            )
        for column in np.flatnonzero(undecided[left_is_leaf].any(axis=0)):
            stack.append(
                (
                    left_ids[left_is_leaf & undecided[:, column]],
                    right.below(right_ids[[column]]),
                )
            )


def _select_pairs(
    left_ids: np.ndarray, right_ids: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.divmod(np.flatnonzero(mask), len(right_ids))
    return left_ids[rows], right_ids[columns]


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Return a ball id for each point. A point not covered by an earlier ball becomes the centre of a new one."""
    ball_ids, count = np.full(len(points), -1), 0
    for centre in range(len(points)):
        if ball_ids[centre] < 0:
            remaining = ball_ids[centre:]
            remaining[
                (remaining < 0)
                & (points[centre:] @ points[centre] >= 1 - radius**2 / 2)
            ] = count
            ball_ids[centre], count = count, count + 1
    return ball_ids
