"""NumPy routines for random forests: per-block histograms, split selection from merged histograms, and voting.

All randomness is derived by hashing IDs and all counts are integers, so the trees do not depend on how the rows
are partitioned into blocks or on the order in which histograms are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sitewarden.functions.hashing import mix64

N_BINS = 32
# Poisson bootstrap: the number of times each row is sampled is Poisson distributed with mean 1.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
NODES_PER_BATCH = 2048


class TreeEnsemble(NamedTuple):
    """Decision trees stored in parallel arrays, with one entry per node. Root nodes come first."""

    seeds: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray  # left child index (the right child follows it), or 0 for a leaf
    is_open: np.ndarray  # whether the node is a leaf that has yet to be split
    counts: np.ndarray  # class counts per node, flattened in node order


def generate_tree_seeds(seed: int, first_tree: int, n_trees: int) -> np.ndarray:
    """Generate one seed per tree, which determines its bootstrap sample and the seeds of all its nodes."""
    tree_ids = np.arange(first_tree, first_tree + n_trees, dtype=np.uint64)
    return mix64(mix64(np.array([seed])) + tree_ids).view(np.int64)


def init_trees(seeds: np.ndarray, n_classes: int) -> TreeEnsemble:
    """Create one tree per seed, each consisting of a single open root node."""
    return _make_leaves(
        seeds, np.ones(len(seeds), bool), np.zeros(len(seeds) * n_classes, np.int64)
    )


def binned_row_dtype(n_features: int) -> np.dtype:
    """Return the dtype of a binned row: its ID, its class index, and a one-byte bin index per feature."""
    return np.dtype([("id", "<i8"), ("label", "<i4"), ("bins", "u1", (n_features,))])


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return N_BINS - 1 midpoint edges that divide the distinct values evenly. Unused edges are infinity."""
    distinct = np.unique(values)
    ends = np.flatnonzero(np.diff(np.arange(len(distinct)) * N_BINS // len(distinct)))
    return np.pad(
        distinct[ends] / 2 + distinct[ends + 1] / 2,
        (0, N_BINS - 1 - len(ends)),
        constant_values=np.inf,
    )


def bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, given one row of ascending ``edges`` per feature."""
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]
    return np.column_stack(bins).astype(np.uint8)


def compute_histogram(
    ensemble: TreeEnsemble, n_trees: int, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count a block's bootstrap samples by (open node, candidate feature, bin, class). Return the cells and counts."""
    root, row_idx = _draw_bootstrap_samples(ensemble.seeds[:n_trees], rows)
    node = _traverse_trees(ensemble, rows["bins"], row_idx, root, math.inf)
    return _count_histogram_cells(
        ensemble, rows, row_idx[ensemble.is_open[node]], node[ensemble.is_open[node]]
    )


def merge_histograms(
    *histograms: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum sparse histograms returned by ``compute_histogram``."""
    cells, cell_counts = map(np.concatenate, zip(*histograms, strict=True))
    cells, inverse = np.unique(cells, return_inverse=True)
    return cells, np.bincount(inverse, cell_counts).astype(np.int64)


def grow_subtrees(
    ensemble: TreeEnsemble,
    tree_seeds: np.ndarray,
    rows: np.ndarray,
    min_leaf: int,
    n_levels: int,
) -> TreeEnsemble:
    """Finish growing subtrees whose rows are all in memory. ``tree_seeds`` holds the seed of each one's parent tree."""
    node, row_idx = _draw_bootstrap_samples(tree_seeds, rows)
    while n_levels and ensemble.is_open.any():
        row_idx = row_idx[ensemble.is_open[node]]
        node = node[ensemble.is_open[node]]
        ensemble = split(
            ensemble,
            *_count_histogram_cells(ensemble, rows, row_idx, node),
            rows["bins"].shape[1],
            min_leaf,
        )
        node = _traverse_trees(ensemble, rows["bins"], row_idx, node, 1)
        n_levels = n_levels - 1
    return ensemble._replace(is_open=np.zeros_like(ensemble.is_open))


def count_samples_per_node(ensemble: TreeEnsemble) -> np.ndarray:
    """Return the number of bootstrap samples that reach each node."""
    return ensemble.counts.reshape(len(ensemble.seeds), -1).sum(axis=1)


def compute_node_depths(ensemble: TreeEnsemble, n_trees: int) -> np.ndarray:
    """Return the depth of each node, with roots at depth 0."""
    depths = np.zeros(len(ensemble.seeds), np.int32)
    frontier = np.arange(n_trees)
    depth = 0
    while len(frontier):
        depths[frontier], left = depth, ensemble.left[frontier]
        frontier = np.concatenate([left[left > 0], left[left > 0] + 1])
        depth = depth + 1
    return depths


def group_rows_by_open_leaf(
    ensemble: TreeEnsemble, tree: int, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``rows`` by the open leaf they reach in one tree, returning (leaf index, rows) pairs."""
    leaf = _traverse_trees(
        ensemble, rows["bins"], np.arange(len(rows)), np.full(len(rows), tree), math.inf
    )
    row_idx = np.flatnonzero(ensemble.is_open[leaf])
    row_idx = row_idx[leaf[row_idx].argsort(kind="stable")]
    leaves, group_starts = np.unique(leaf[row_idx], return_index=True)
    return zip(leaves.tolist(), np.split(rows[row_idx], group_starts[1:]))


def get_in_bag_rows(tree_seed: np.int64, rows: np.ndarray) -> np.ndarray:
    """Return the rows that appear at least once in a tree's bootstrap sample."""
    return rows[np.unique(_draw_bootstrap_samples(np.array([tree_seed]), rows)[1])]


def split(
    ensemble: TreeEnsemble,
    cells: np.ndarray,
    cell_counts: np.ndarray,
    n_features: int,
    min_leaf: int,
) -> TreeEnsemble:
    """Grow one level, giving each open node its best Gini split with at least ``min_leaf`` samples per child."""
    n_nodes = len(ensemble.seeds)
    candidates = _sample_features(ensemble.seeds, n_features)
    shape = (candidates.shape[1], N_BINS, _n_classes(ensemble))
    feature = ensemble.feature.copy()
    threshold = ensemble.cut.copy()
    counts = ensemble.counts.reshape(n_nodes, -1).copy()
    left_counts = np.zeros_like(counts)
    for start in range(0, n_nodes, NODES_PER_BATCH):
        batch = slice(
            *np.searchsorted(
                cells, np.array([start, start + NODES_PER_BATCH]) * math.prod(shape)
            )
        )
        nodes, inverse = np.unique(
            cells[batch] // math.prod(shape), return_inverse=True
        )
        cum_counts = np.zeros((len(nodes), *shape), np.int64)
        cum_counts[
            inverse, *np.unravel_index(cells[batch] % math.prod(shape), shape)
        ] = cell_counts[batch]
        cum_counts = cum_counts.cumsum(axis=2)
        purity = _weighted_gini_purity(cum_counts, min_leaf) + _weighted_gini_purity(
            cum_counts[:, :, -1:] - cum_counts, min_leaf
        )
        best_candidate, best_bin = np.divmod(
            purity.reshape(len(nodes), shape[0] * N_BINS).argmax(axis=1), N_BINS
        )
        best = (np.arange(len(nodes)), best_candidate, best_bin)
        # When adjacent thresholds produce the same split, pick the middle one to maximize the margin.
        n_ties = (
            cum_counts[best[:2]].sum(axis=2)
            == cum_counts[best].sum(axis=1, keepdims=True)
        ).sum(axis=1)
        feature[nodes], threshold[nodes] = (
            candidates[nodes, best_candidate],
            best_bin + n_ties // 2,
        )
        counts[nodes], left_counts[nodes] = (
            cum_counts[:, 0, -1],
            cum_counts[best] * np.isfinite(purity[best])[:, None],
        )

    parents = np.flatnonzero(left_counts.any(axis=1))
    left = ensemble.left.copy()
    left[parents] = n_nodes + 2 * np.arange(len(parents))
    child_counts = np.stack(
        [left_counts[parents], counts[parents] - left_counts[parents]], axis=1
    ).reshape(-1, shape[2])
    can_split = (child_counts.max(axis=1) < child_counts.sum(axis=1)) & (
        child_counts.sum(axis=1) >= 2 * min_leaf
    )
    children = _make_leaves(
        mix64((ensemble.seeds[parents, None] ^ np.array([-1, -2])).ravel()),
        can_split,
        child_counts.ravel(),
    )
    updated = TreeEnsemble(
        ensemble.seeds,
        feature,
        threshold,
        left,
        np.zeros(n_nodes, bool),
        counts.ravel(),
    )
    return TreeEnsemble(*map(np.concatenate, zip(updated, children, strict=True)))


def sum_tree_votes(
    ensemble: TreeEnsemble,
    n_trees: int,
    bins: np.ndarray,
    forest_sizes: Sequence[tuple[int, int]],
) -> np.ndarray:
    """Sum each row's class probabilities (in millionths) over the trees, for each (trees, depth) in ``forest_sizes``.

    A smaller forest is a depth-limited prefix of a larger one, so a single traversal covers all sizes. A row that
    reaches an open leaf before the maximum depth gets no vote here; the subtree grown from that leaf votes instead.
    """
    counts = ensemble.counts.reshape(len(ensemble.seeds), -1)
    probs = counts * 1_000_000 // np.maximum(counts.sum(axis=1, keepdims=True), 1)
    node_depths = compute_node_depths(ensemble, n_trees)
    votes = np.zeros((len(forest_sizes), len(bins), probs.shape[1]), np.int64)
    (node, row_idx), depth = np.divmod(np.arange(n_trees * len(bins)), len(bins)), 0
    for index in np.argsort([size[1] for size in forest_sizes]):
        n_voting_trees, max_depth = forest_sizes[index]
        node = _traverse_trees(ensemble, bins, row_idx, node, max_depth - depth)
        depth = max_depth
        final_probs = probs * ~(ensemble.is_open & (node_depths < max_depth))[:, None]
        votes[index] = final_probs[
            node.reshape(n_trees, -1)[: max(n_voting_trees, 0)]
        ].sum(axis=0)
    return votes


def _draw_bootstrap_samples(
    seeds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree index and row index of every bootstrap sample."""
    uniforms = mix64(seeds[:, None] ^ mix64(rows["id"]).view(np.int64)) / 2.0**64
    sample_counts = np.searchsorted(POISSON_CDF, uniforms.ravel())
    return np.divmod(
        np.repeat(np.arange(sample_counts.size), sample_counts), max(len(rows), 1)
    )


def _count_histogram_cells(
    ensemble: TreeEnsemble, rows: np.ndarray, row_idx: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    candidates = _sample_features(ensemble.seeds, rows["bins"].shape[1])
    slots = node[:, None] * candidates.shape[1] + np.arange(candidates.shape[1])
    cells = (
        slots * N_BINS + rows["bins"][row_idx[:, None], candidates[node]]
    ) * _n_classes(ensemble) + rows["label"][row_idx, None]
    return np.unique(cells, return_counts=True)


def _make_leaves(
    seeds: np.ndarray, is_open: np.ndarray, counts: np.ndarray
) -> TreeEnsemble:
    return TreeEnsemble(
        seeds.view(np.int64), *np.zeros((3, len(seeds)), np.int32), is_open, counts
    )


def _n_classes(ensemble: TreeEnsemble) -> int:
    return len(ensemble.counts) // len(ensemble.seeds)


def _sample_features(seeds: np.ndarray, n_features: int) -> np.ndarray:
    """Sample ``ceil(sqrt(n_features))`` candidate features independently for each node."""
    return mix64(seeds[:, None] ^ np.arange(n_features)).argsort(axis=1)[
        :, : math.ceil(math.sqrt(n_features))
    ]


def _traverse_trees(
    ensemble: TreeEnsemble,
    bins: np.ndarray,
    row_idx: np.ndarray,
    node: np.ndarray,
    n_levels: float,
) -> np.ndarray:
    while n_levels and (left := ensemble.left[node]).any():
        node = np.where(
            left,
            left + (bins[row_idx, ensemble.feature[node]] > ensemble.cut[node]),
            node,
        )
        n_levels -= 1
    return node


def _weighted_gini_purity(counts: np.ndarray, min_leaf: int) -> np.ndarray:
    """Return ``size * (1 - Gini impurity)`` for one side of a split, or -inf if it is smaller than ``min_leaf``."""
    size = counts.sum(axis=-1)
    return np.where(
        size >= min_leaf,
        np.square(counts, dtype=float).sum(axis=-1) / np.maximum(size, 1),
        -np.inf,
    )
