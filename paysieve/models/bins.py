"""Compute candidate split thresholds per feature, and bin rows for histogram-based tree training."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.copies import count_rows
from paysieve.models.blocks import Block, as_blocks, matrix_width, slots_of_kind
from paysieve.operators.splits import SEED

# One ascending array per feature. A value equal to a threshold falls in the lower bin.
Thresholds = list[np.ndarray]

# Each row's cells (global bin indices) are stored in fixed-width strips, which are much faster to gather than scalars.
STRIP_WIDTH = 16
_STRIPS_PER_SORT = 2**14
_MIN_SAMPLE_ROWS = 10_000


def find_thresholds(matrix: DataFrame, max_bins: int) -> Thresholds:
    """Return the thresholds Spark ML's trees would use: quantiles of the same sample of ``max_bins**2`` rows."""
    spark = matrix.sparkSession
    num_features = matrix_width(matrix)
    binary_features = slots_of_kind(matrix, "binary")
    row_count, total_weight = matrix.agg(F.count("*"), count_rows(matrix)).first()
    num_bins = min(max_bins, row_count)
    sample_size = min(max(num_bins**2, _MIN_SAMPLE_ROWS), row_count)
    fraction = sample_size / row_count
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
        sampled_rdd = matrix._jdf.javaRDD().sample(False, fraction, seed)
        matrix = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, matrix._jdf.schema()),
            spark,
        )
    blocks = as_blocks(
        matrix.coalesce(spark.sparkContext.defaultParallelism), sample_size
    )
    counts = blocks.flatMap(partial(_nonzero_counts, binary_features)).groupByKey()
    thresholds = counts.mapValues(
        partial(_quantile_thresholds, num_bins, fraction * total_weight)
    ).collectAsMap()
    return [
        np.array([0.5]) if feature in binary_features else thresholds[feature]
        for feature in range(num_features)
    ]


def _nonzero_counts(
    skipped: set[int], block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    for feature, column in enumerate(block.columns):
        if feature not in skipped:
            yield feature, _value_counts(
                column[column != 0], block.weights[column != 0]
            )


def _value_counts(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([distinct, np.bincount(inverse, weights)], float)


def _quantile_thresholds(
    bins: int, weight: float, parts: Iterable[np.ndarray]
) -> np.ndarray:
    nonzero = np.hstack(list(parts))
    zeros = weight - nonzero[1].sum()
    values, counts = _value_counts(
        *(np.hstack([nonzero, [[0], [zeros]]]) if zeros > 1e-13 * weight else nonzero)
    )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    split_indices = []
    target_count = weight / bins
    for i, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(i)
            target_count += weight / bins
    return midpoints[split_indices]


def _cell_offsets(thresholds: Thresholds) -> np.ndarray:
    """Return each feature's first cell, then the total cell count. A cell is a bin indexed across all features."""
    return np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])


def merge_thresholds(choices: Iterable[Thresholds]) -> Thresholds:
    """Return the per-feature union of the threshold sets (the fine thresholds), so rows are binned once for all fits."""
    return [np.unique(np.concatenate(edge_arrays)) for edge_arrays in zip(*choices)]


class Bins:
    """The histogram layout for one set of thresholds, and its mapping to the merged fine bins.

    A histogram holds one sum per cell, then an entry for strip padding, then the total over all its rows.
    """

    def __init__(self, thresholds: Thresholds, merged: Thresholds) -> None:
        self.first_cells = _cell_offsets(thresholds)
        self.size = self.first_cells[-1] + 2
        self.slots = np.repeat(np.arange(len(merged)), np.diff(self.first_cells))
        self.upper_ends = np.concatenate(
            [np.append(edges, np.inf) for edges in thresholds]
        )
        self.last_fine_bins = np.concatenate(
            [
                _upper_bounds_to_bins(edges, fine)
                for edges, fine in zip(thresholds, merged)
            ]
        )
        coarse = (
            offset + _upper_bounds_to_bins(fine, edges)
            for offset, edges, fine in zip(self.first_cells, thresholds, merged)
        )
        self.cell_of_fine = np.concatenate([*coarse, self.first_cells[-1:]])


def _upper_bounds_to_bins(
    upper_bounds: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return np.searchsorted(thresholds, np.append(upper_bounds, np.inf))


@dataclass(frozen=True)
class BinnedBlock(Block):
    """A block whose ``columns`` hold fine bin indices.

    ``strips`` stores each row's cells sparsely, omitting each feature's most frequent cell (``usual``).
    """

    usual: np.ndarray
    strips: np.ndarray
    first_strips: np.ndarray
    padding: int

    @classmethod
    def of(cls, block: Block, fine_thresholds: Thresholds) -> BinnedBlock:
        """Bin a block's feature values."""
        columns = [
            np.searchsorted(edges, values).astype(np.min_scalar_type(len(edges)))
            for edges, values in zip(fine_thresholds, block.columns)
        ]
        cell_offsets = _cell_offsets(fine_thresholds)
        modes = [int(np.bincount(column).argmax()) for column in columns]
        lengths = np.zeros(len(block.labels), np.int32)
        for column, mode in zip(columns, modes):
            lengths += column != mode
        strip_offsets = np.append(0, np.cumsum(-(-lengths // STRIP_WIDTH)))
        cells = np.full(
            strip_offsets[-1] * STRIP_WIDTH,
            cell_offsets[-1],
            np.min_scalar_type(cell_offsets[-1]),
        )
        write_positions = strip_offsets[:-1] * STRIP_WIDTH
        for offset, column, mode in zip(cell_offsets, columns, modes):
            rows = np.flatnonzero(column != mode)
            cells[write_positions[rows]] = offset + column[rows].astype(np.int64)
            write_positions[rows] += 1
        sparse_fields = (
            cell_offsets[:-1] + modes,
            cells.reshape(-1, STRIP_WIDTH),
            strip_offsets.astype(np.int32),
        )
        return cls(
            block.labels,
            block.weights,
            block.folds,
            columns,
            *sparse_fields,
            int(cell_offsets[-1]),
        )

    def above(self, feature: int, split_bin: int) -> np.ndarray:
        """Return 1 for each row above ``split_bin``, else 0. ``split_bin`` must not be the feature's last bin."""
        return (self.columns[feature] > split_bin).view(np.uint8)

    def histogram(
        self, bins: Bins, rows: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Sum the values of the given rows by cell."""
        starts = self.first_strips[rows]
        counts = self.first_strips[1:][rows] - starts
        strip_indices = np.repeat(
            starts - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        sums = np.zeros(bins.size, values.dtype)
        strip_values = np.repeat(values, counts)
        chunk_size = 1024
        for start in range(0, len(strip_indices), chunk_size):
            cells = bins.cell_of_fine.take(
                self.strips.take(
                    strip_indices[start : start + chunk_size], axis=0
                ).ravel()
            )
            np.add.at(
                sums,
                cells,
                np.repeat(strip_values[start : start + chunk_size], STRIP_WIDTH),
            )
        return self._completed(bins, sums, values.sum())

    def cell_sums(self, value_arrays: Sequence[np.ndarray]) -> np.ndarray:
        """For each array of per-row values, return its sums by stored fine cell, then 0 for padding, then its total.

        Cells are sorted once for all arrays, in chunks small enough to stay in the CPU cache.
        """
        values = np.column_stack(value_arrays)
        chunk_size = 4096
        sums = np.zeros((self.padding + 2, len(value_arrays)))
        strip_to_row = np.repeat(
            np.arange(len(self.labels)), np.diff(self.first_strips)
        )
        for offset in range(0, len(self.strips), _STRIPS_PER_SORT):
            cells = self.strips[offset : offset + _STRIPS_PER_SORT].ravel()
            order = np.argsort(cells, kind="stable")[
                : np.count_nonzero(cells != self.padding)
            ]
            cells = cells.take(order)
            rows = strip_to_row[offset:].take(order // STRIP_WIDTH)
            for start in range(0, len(order), chunk_size):
                chunk = cells[start : start + chunk_size]
                runs = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
                sums[chunk[runs]] += np.add.reduceat(
                    values.take(rows[start : start + chunk_size], axis=0), runs
                )
        sums[-1] = [array.sum() for array in value_arrays]
        return sums.T

    def coarsened(self, bins: Bins, cell_sums: np.ndarray) -> np.ndarray:
        """Aggregate one row of ``cell_sums`` output into a histogram over ``bins``."""
        sums = np.zeros(bins.size, cell_sums.dtype)
        np.add.at(sums, bins.cell_of_fine, cell_sums[:-1])
        return self._completed(bins, sums, cell_sums[-1])

    def _completed(self, bins: Bins, sums: np.ndarray, total: complex) -> np.ndarray:
        """Fill in each feature's most frequent cell by subtracting its other cells from the total."""
        sums[-1] = total
        sums[bins.cell_of_fine[self.usual]] += sums[-1] - np.add.reduceat(
            sums[:-2], bins.first_cells[:-1]
        )
        return sums
