"""Fit many boosted models in shared passes, with the binning, loss, step size and split rule of ``GBTClassifier``.

Each pass grows every model's current tree by one level. Tasks aggregate their rows into histograms, a shuffle merges
them per model, and only the best splits are collected to the driver. Only the lower-weight sibling is aggregated; the
other is derived by histogram subtraction from the parent. Node n has children 2n and 2n+1.

Statistics are packed into complex numbers: the real part is the weight and the imaginary part the weighted residual.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD, Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from paysieve.models.bins import BinnedBlock, Bins, merge_thresholds, find_thresholds
from paysieve.models.blocks import Block, cached
from paysieve.models.candidates import MIN_INFO_GAIN, Candidate
from paysieve.models.fraud_model import copy_estimator_params
from paysieve.session import run_concurrently

ROOT = 1

# Cached margins are refreshed after this many trees. In between, it is cheaper to apply new trees on the fly.
# With many fits, the cost of caching a block is amortised, so the refresh happens twice as often.
TREES_PER_REFRESH = 10

# Minimum number of fits for shared work to pay off, such as sorting a block by cell to build all root histograms.
_MANY_FITS = 6

_ALL = slice(None)

# Gains within this relative tolerance are tied. Ties go to the first feature, regardless of summation order.
_TIE_TOLERANCE = 1e-10

# A block and the cached margins of each fit, which are None before the first refresh.
_Rows = tuple[BinnedBlock, np.ndarray | None]


class _Split(NamedTuple):
    slot: int
    last_bin: int
    threshold: float
    gain: float
    left: complex
    right: complex


@dataclass
class Tree:
    step: float
    splits: dict[int, _Split] = field(default_factory=dict)
    means: dict[int, float] = field(default_factory=dict)
    place_of: dict[int, int] = field(default_factory=lambda: {ROOT: 0})

    def set_mean(self, node: int, mean: float) -> None:
        """Record a node's mean residual, and assign it an index if it is new."""
        self.means[node] = mean
        self.place_of.setdefault(node, len(self.place_of))

    def places(self, block: BinnedBlock) -> np.ndarray:
        """Return each row's leaf index, which is the leaf's position in ``means``."""
        return np.broadcast_to(
            self._places(block, ROOT, np.min_scalar_type(len(self.place_of))),
            len(block.labels),
        )

    def _places(self, block: BinnedBlock, node: int, kind: np.dtype) -> np.ndarray:
        if (split := self.splits.get(node)) is None:
            return kind.type(self.place_of[node])
        left = self._places(block, 2 * node, kind)
        right = self._places(block, 2 * node + 1, kind)
        # A branchless select over whole byte columns is several times faster than indexing each child's rows.
        return left ^ (left ^ right) * block.above(split.slot, split.last_bin)

    def rows_of(
        self, node: int, leaf_indices: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the rows selected by ``mask`` that reach this leaf."""
        return np.flatnonzero((leaf_indices == self.place_of[node]) & mask)

    def steps(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Return the tree's margin contribution for each leaf index."""
        return (self.step * np.fromiter(self.means.values(), float)).take(leaf_indices)

    def nodes_to_sum(self, depth: int) -> set[int]:
        """Return the nodes to aggregate at this depth: the root, or the lower-weight node of each sibling pair."""
        parents = (
            item for item in self.splits.items() if item[0].bit_length() == depth
        )
        return (
            {2 * node + (split.right.real < split.left.real) for node, split in parents}
            if depth
            else {ROOT}
        )


@dataclass
class _FitState:
    """Training state for one model. ``recent`` holds the trees not yet included in the cached margins."""

    no: int
    left_out: int
    candidate: Candidate
    recent: list[Tree] = field(default_factory=list)

    def margins(
        self,
        block: BinnedBlock,
        base_margins: np.ndarray | None,
        trees: int,
        rows: np.ndarray | slice = _ALL,
    ) -> np.ndarray:
        """Return the rows' margins after applying the first ``trees`` recent trees."""
        margins = (
            np.zeros(len(block.labels))
            if base_margins is None
            else base_margins[self.no]
        )[rows]
        for tree in self.recent[:trees]:
            margins = margins + tree.steps(tree.places(block)[rows])
        return margins

    def amounts(
        self,
        block: BinnedBlock,
        base_margins: np.ndarray | None,
        rows: np.ndarray | slice = _ALL,
    ) -> np.ndarray:
        """Return each row's histogram contribution for the current tree. Held-out rows contribute zero."""
        prior_trees = len(self.recent) - 1
        margins = self.margins(block, base_margins, prior_trees, rows)
        residuals = _residuals(
            block.labels[rows], margins, base_margins is None and not prior_trees
        )
        return (
            block.weights[rows]
            * (block.folds[rows] != self.left_out)
            * (1 + 1j * residuals)
        )


def fit_boosted(
    blocks: RDD[Block],
    wanted: Sequence[tuple[Candidate, int]],
    rows_without: Mapping[int, DataFrame],
) -> list[GBTClassificationModel]:
    """Fit one model per (candidate, held-out fold) pair. ``rows_without`` maps each such fold to its training rows."""
    ensembles, num_features = train_ensembles(blocks, wanted, rows_without)
    return [
        _to_spark_model(
            rows_without[fold].sparkSession, candidate.estimator(), trees, num_features
        )
        for (candidate, fold), trees in zip(wanted, ensembles)
    ]


def train_ensembles(
    blocks: RDD[Block],
    wanted: Sequence[tuple[Candidate, int]],
    rows_without: Mapping[int, DataFrame],
) -> tuple[list[list[tuple[Tree, dict]]], int]:
    """Train the requested ensembles. Return each one's (tree, leaf moments) pairs, and the number of features."""
    spark = rows_without[wanted[0][1]].sparkSession
    bin_keys = list(
        dict.fromkeys((fold, candidate.max_bins) for candidate, fold in wanted)
    )
    thresholds = run_concurrently(
        spark, lambda key: find_thresholds(rows_without[key[0]], key[1]), bin_keys
    )
    merged = merge_thresholds(thresholds)
    fits = [
        _FitState(fit_id, fold, candidate)
        for fit_id, (candidate, fold) in enumerate(wanted)
    ]
    estimators = [candidate.estimator() for candidate, _ in wanted]
    ensembles = [[] for _ in fits]
    num_iterations = max(candidate.max_iter for candidate, _ in wanted)
    trees_per_refresh = (
        max(TREES_PER_REFRESH // 2, 1) if len(fits) >= _MANY_FITS else TREES_PER_REFRESH
    )
    with ExitStack() as stack:
        bins = spark.sparkContext.broadcast(
            {key: Bins(edges, merged) for key, edges in zip(bin_keys, thresholds)}
        )
        stack.callback(bins.destroy)
        binned = blocks.map(lambda block: (BinnedBlock.of(block, merged), None))
        rows = stack.enter_context(cached(binned))
        for iteration in range(1, num_iterations + 1):
            active_fits = [fit for fit in fits if iteration <= fit.candidate.max_iter]
            for fit in active_fits:
                fit.recent.append(
                    Tree(1.0 if iteration == 1 else estimators[fit.no].getStepSize())
                )
            _grow_trees(rows, active_fits, bins)
            if iteration % trees_per_refresh and iteration < num_iterations:
                continue
            moments = (
                rows.flatMap(partial(_leaf_moments, fits))
                .reduceByKey(_merge_sums)
                .collectAsMap()
            )
            if iteration < num_iterations:
                previous_rows, rows = rows, stack.enter_context(
                    cached(rows.map(partial(_update_margins, fits)))
                )
                rows.count()
                previous_rows.unpersist()
            for fit in fits:
                ensembles[fit.no] += [
                    (tree, moments[fit.no, tree_idx])
                    for tree_idx, tree in enumerate(fit.recent)
                ]
            fits = [_FitState(fit.no, fit.left_out, fit.candidate) for fit in fits]
    return ensembles, len(merged)


def _grow_trees(rows: RDD[_Rows], fits: Sequence[_FitState], bins: Broadcast) -> None:
    """Grow each fit's current tree from the root, one pass per level."""
    level, depth = None, 0
    with ExitStack() as stack:
        while fits:
            fits_by_id = {fit.no: fit for fit in fits}
            histograms = rows.mapPartitions(partial(_histograms, fits, depth, bins))
            if level is not None:
                histograms = histograms.union(
                    level.flatMap(partial(_parent_histograms, set(fits_by_id)))
                )
            num_partitions = min(len(fits), rows.getNumPartitions())
            bin_keys = {fit.no: (fit.left_out, fit.candidate.max_bins) for fit in fits}
            partitioned = histograms.partitionBy(num_partitions, list(fits_by_id).index)
            level = stack.enter_context(
                cached(partitioned.mapPartitions(partial(_split_nodes, bin_keys, bins)))
            )
            stack.callback(level.cleanShuffleDependencies)
            for fit_id, node, mean, split in level.keys().collect():
                tree = fits_by_id[fit_id].recent[-1]
                tree.set_mean(node, mean)
                if split:
                    tree.splits[node] = split
                    for child, total in enumerate(
                        (split.left, split.right), start=2 * node
                    ):
                        tree.set_mean(child, total.imag / total.real)
            depth += 1
            fits = [
                fit
                for fit in fits
                if depth < fit.candidate.max_depth
                and fit.recent[-1].nodes_to_sum(depth)
            ]


def _residuals(
    labels: np.ndarray, margins: np.ndarray, is_first_tree: bool
) -> np.ndarray:
    """Return the pseudo-residuals: -1/+1 labels for the first tree, then the negative gradient of the logistic loss."""
    signs = 2.0 * labels - 1
    return signs if is_first_tree else 4 * signs / (1 + np.exp(2 * signs * margins))


def _merge_sums(sums: dict, more: Mapping) -> dict:
    for key, values in more.items():
        sums[key] = sums[key] + values if key in sums else values
    return sums


def _histograms(
    fits: Sequence[_FitState], depth: int, bins: Broadcast, parts: Iterable[_Rows]
) -> Iterable[tuple]:
    """Aggregate one partition into per-fit histograms for the ``nodes_to_sum`` at this depth."""
    sums = {fit.no: {} for fit in fits}
    layouts = [bins.value[fit.left_out, fit.candidate.max_bins] for fit in fits]
    for block, base_margins in parts:
        if not depth and len(fits) >= _MANY_FITS:
            partials = _root_histograms(fits, layouts, block, base_margins)
        else:
            partials = (
                _node_histograms(fit, depth, layout, block, base_margins)
                for fit, layout in zip(fits, layouts)
            )
        for fit, histograms in zip(fits, partials):
            _merge_sums(sums[fit.no], histograms)
    return sums.items()


def _root_histograms(
    fits: Sequence[_FitState],
    layouts: Sequence[Bins],
    block: BinnedBlock,
    base_margins: np.ndarray | None,
) -> Iterator[dict]:
    """Yield each fit's root histogram. Fits with the same held-out fold share weights, which are summed once."""
    folds = list({fit.left_out for fit in fits})
    weights = [block.weights * (block.folds != fold) for fold in folds]
    sums = block.cell_sums(
        [*weights, *(fit.amounts(block, base_margins).imag for fit in fits)]
    )
    for fit, layout, residuals in zip(fits, layouts, sums[len(folds) :]):
        yield {
            ROOT: block.coarsened(
                layout, sums[folds.index(fit.left_out)] + 1j * residuals
            )
        }


def _node_histograms(
    fit: _FitState,
    depth: int,
    bins: Bins,
    block: BinnedBlock,
    base_margins: np.ndarray | None,
) -> dict:
    tree = fit.recent[-1]
    leaf_indices = tree.places(block)
    train_mask = block.folds != fit.left_out
    nodes = {
        node: tree.rows_of(node, leaf_indices, train_mask)
        for node in tree.nodes_to_sum(depth)
    }
    row_stats = fit.amounts(block, base_margins, np.concatenate(list(nodes.values())))
    by_node = np.split(row_stats, np.cumsum([len(rows) for rows in nodes.values()]))
    return {
        node: block.histogram(bins, rows, stats)
        for (node, rows), stats in zip(nodes.items(), by_node)
        if len(rows)
    }


def _parent_histograms(growing: set[int], entry: tuple) -> list[tuple]:
    (fit_id, node, _, split), histogram = entry
    return [(fit_id, {node: histogram})] if split and fit_id in growing else []


def _split_nodes(
    choices: Mapping[int, tuple], bins: Broadcast, parts: Iterable[tuple]
) -> Iterator[tuple]:
    """Merge partial histograms, derive the higher-weight siblings by subtraction, and find each node's best split."""
    sums_by_fit = {}
    for fit_id, sums in parts:
        _merge_sums(sums_by_fit.setdefault(fit_id, {}), sums)
    for fit_id, sums in sums_by_fit.items():
        aggregated = {node: hist for node, hist in sums.items() if node // 2 in sums}
        derived = {
            node ^ 1: sums[node // 2] - hist for node, hist in aggregated.items()
        }
        for node, hist in (aggregated | derived or sums).items():
            yield (
                fit_id,
                node,
                float(hist[-1].imag / hist[-1].real),
                _best_split(hist, bins.value[choices[fit_id]]),
            ), hist


def _best_split(histogram: np.ndarray, bins: Bins) -> _Split | None:
    """Return the split that most reduces residual variance, or None if no gain reaches ``MIN_INFO_GAIN``."""
    total = histogram[-1]
    cells = histogram[:-2].copy()
    # Each feature's cells sum to the total, so subtracting it resets the cumulative sum at feature boundaries.
    cells[bins.first_cells[1:-1]] -= total
    left = np.cumsum(cells)
    left -= (left[bins.first_cells[:-1]] - histogram[bins.first_cells[:-1]])[bins.slots]
    valid_cells = np.flatnonzero((left.real > 0) & (left.real < total.real))
    left, right = left[valid_cells], total - left[valid_cells]
    gains = (
        left.real
        * right.real
        * ((left.imag / left.real - right.imag / right.real) / total.real) ** 2
    )
    if gains.max(initial=0) < MIN_INFO_GAIN:
        return None
    best = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    cell = valid_cells[best]
    fields = (
        bins.slots[cell],
        bins.last_fine_bins[cell],
        bins.upper_ends[cell],
        gains[best],
        left[best],
        right[best],
    )
    return _Split(*(value.item() for value in fields))


def _update_margins(fits: Sequence[_FitState], part: _Rows) -> _Rows:
    block, base_margins = part
    return block, np.array(
        [fit.margins(block, base_margins, len(fit.recent)) for fit in fits]
    )


def _leaf_moments(fits: Sequence[_FitState], part: _Rows) -> Iterator[tuple]:
    """Yield each recent tree's leaf moments: weight, weighted sums of residuals and their squares, and row count."""
    block, base_margins = part
    for fit in fits:
        rows = np.flatnonzero(block.folds != fit.left_out)
        labels = block.labels[rows]
        weights = block.weights[rows]
        margins = fit.margins(block, base_margins, 0, rows)
        for i, tree in enumerate(fit.recent):
            leaf_indices, residuals = tree.places(block)[rows], _residuals(
                labels, margins, base_margins is None and not i
            )
            terms = (weights, weights * residuals, weights * residuals**2, None)
            moments = np.column_stack(
                [np.bincount(leaf_indices, term, len(tree.means)) for term in terms]
            )
            yield (fit.no, i), {
                node: stats
                for node, stats in zip(tree.means, moments)
                if node not in tree.splits
            }
            margins = margins + tree.steps(leaf_indices)


def _to_spark_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[tuple[Tree, dict]],
    width: int,
) -> GBTClassificationModel:
    """Convert the trees to a Spark ML model via Py4J, since only the JVM classes can be constructed from nodes."""
    package = spark._jvm.org.apache.spark
    leaf_cls = package.ml.tree.LeafNode
    internal_cls = package.ml.tree.InternalNode
    split_cls = package.ml.tree.ContinuousSplit
    variance_cls = package.mllib.tree.impurity.VarianceCalculator
    parse_vector = package.mllib.linalg.Vectors.parse
    tree_cls = package.ml.regression.DecisionTreeRegressionModel

    def build_node(
        tree: Tree, leaf_moments: Mapping[int, np.ndarray], node: int
    ) -> tuple[JavaObject, np.ndarray]:
        split = tree.splits.get(node)
        children = [
            build_node(tree, leaf_moments, 2 * node + side) for side in (0, 1) if split
        ]
        moments = (
            sum(child_moments for _, child_moments in children)
            if split
            else leaf_moments[node]
        )
        weight, total, sum_squares, count = moments.tolist()
        stats = variance_cls(
            parse_vector(f"[{weight},{total},{sum_squares}]").toArray(), int(count)
        )
        mean = tree.means[node]
        impurity = (sum_squares - total**2 / weight) / weight
        if not split:
            return leaf_cls(mean, impurity, stats), moments
        (left, _), (right, _) = children
        return (
            internal_cls(
                mean,
                impurity,
                split.gain,
                left,
                right,
                split_cls(split.slot, split.threshold),
                stats,
            ),
            moments,
        )

    gateway = spark.sparkContext._gateway
    java_trees, tree_weights = (
        gateway.new_array(java_cls, len(trees))
        for java_cls in (tree_cls, gateway.jvm.double)
    )
    for i, (tree, leaf_moments) in enumerate(trees):
        java_trees[i], tree_weights[i] = (
            tree_cls(build_node(tree, leaf_moments, ROOT)[0], width),
            tree.step,
        )
    java_model = package.ml.classification.GBTClassificationModel(
        estimator.uid, java_trees, tree_weights, width, 2
    )
    return copy_estimator_params(estimator, GBTClassificationModel(java_model))
