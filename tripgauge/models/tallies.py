"""Distributed histogram aggregation for gradient boosting. Tasks build partial histograms, and Spark merges them."""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, struct

from tripgauge.models.ensemble import Node, FeatureBatch

# Pickle this module by value for the executors, like the model module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of partial histograms per candidate tree that one task merges during tree aggregation.
FAN_IN = 32
DRAFTS_PER_TASK = 16
# Large enough to amortize the overhead of an array operation, small enough to fit in a core's cache.
BLOCK_ROWS = 30_000

Result = TypeVar("Result")

_HISTOGRAM_SCHEMA = "slot int, sums binary"
_BLOCK_SCHEMA = "is_train boolean, n_rows bigint, squares double, bins binary, residuals binary, row_hashes binary"


@dataclass(frozen=True)
class Binning:
    """Bin thresholds, stored as one row of ``cuts`` per feature and padded with at least one infinity.

    A value's bin index is the number of thresholds less than or equal to it. The last bin is reserved for missing
    values.
    """

    features: Sequence[str]
    cuts: np.ndarray

    @property
    def n_bins(self) -> int:
        return self.cuts.shape[1] + 1

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_bins - 1)

    def bins(self) -> Column:
        """Return each row's bin indices packed as binary: one byte per feature, unless there are over 256 bins."""

        @arrow_udf("binary")
        def find_bins(inputs: pa.Array) -> pa.Array:
            values = FeatureBatch.of(inputs).values.values()
            bins = np.column_stack(
                [
                    np.searchsorted(*pair, side="right")
                    for pair in zip(self.cuts, values)
                ]
            )
            return pa.array(map(bytes, bins.astype(self.bin_type)), pa.binary())

        return find_bins(
            struct(*[col(name).cast("double").alias(name) for name in self.features])
        )

    def route(self, tree: Node, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, like :meth:`Node.route`, from ``bins`` of shape (features, rows).

        The tree's thresholds must all be present in ``cuts``.
        """
        leaf_indices = iter(
            np.arange(
                n_leaves := len(tree.leaves()), dtype=np.min_scalar_type(n_leaves)
            )
        )

        def traverse(node: Node) -> np.ndarray:
            if node.feature is None:
                return next(leaf_indices)
            left = traverse(node.less)
            right = traverse(node.not_less)
            feature_idx = self.features.index(node.feature)
            goes_right = bins[feature_idx] > int(
                self.cuts[feature_idx].searchsorted(node.threshold)
            )
            if node.missing_is_less:
                goes_right &= bins[feature_idx] < self.n_bins - 1
            return left + goes_right.view(np.uint8) * (right - left)

        return (
            np.zeros(bins.shape[1], np.intp)
            if tree.feature is None
            else traverse(tree).astype(np.intp)
        )


@dataclass(frozen=True)
class Block:
    """Training or validation rows as arrays. Each block is serialized as one row, so scans need no decoding."""

    is_train: bool
    bins: np.ndarray
    residuals: np.ndarray
    row_hashes: np.ndarray

    @staticmethod
    def read(batches: Iterable[pa.RecordBatch], binning: Binning) -> Iterator[Block]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            bins = np.frombuffer(row["bins"], binning.bin_type).reshape(
                len(binning.features), -1
            )
            yield Block(
                row["is_train"],
                bins,
                np.frombuffer(row["residuals"]),
                np.frombuffer(row["row_hashes"], "u8"),
            )

    def stored(self) -> pa.RecordBatch:
        row = {
            "is_train": self.is_train,
            "n_rows": len(self.residuals),
            "squares": np.square(self.residuals).sum(),
        }
        arrays = {
            "bins": self.bins,
            "residuals": self.residuals,
            "row_hashes": self.row_hashes,
        }
        return pa.RecordBatch.from_pylist(
            [row | {name: values.tobytes() for name, values in arrays.items()}]
        )

    def after(self, trees: Iterable[Node], binning: Binning) -> Block:
        """Return a copy of the block with the trees' predictions subtracted from its residuals."""
        residuals = self.residuals.copy()
        for tree in trees:
            residuals -= np.array([leaf.weight for leaf in tree.leaves()]).take(
                binning.route(tree, self.bins)
            )
        return replace(self, residuals=residuals)


def pack_blocks(rows: DataFrame, binning: Binning) -> DataFrame:
    """Pack rows with ``is_train``, ``bins``, ``residual`` and ``row_hash`` into serialized blocks without a shuffle."""

    def pack(batches: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        train_mask = table["is_train"].to_numpy()
        for is_train in np.unique(train_mask).tolist():
            subset = table.filter(train_mask == is_train)
            bins = (
                np.frombuffer(b"".join(subset["bins"].to_numpy()), binning.bin_type)
                .reshape(len(subset), -1)
                .T
            )
            yield Block(
                is_train,
                bins,
                subset["residual"].to_numpy(),
                subset["row_hash"].to_numpy(),
            ).stored()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (n_buffered_rows := n_buffered_rows + len(batch)) >= BLOCK_ROWS:
                yield from pack(buffer)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield from pack(buffer)

    return rows.mapInArrow(pack_partition, _BLOCK_SCHEMA)


def update_block_residuals(
    blocks: DataFrame, binning: Binning, trees: Sequence[Node]
) -> DataFrame:
    """Subtract the trees' predictions from the residuals of each serialized block."""
    return blocks.mapInArrow(
        lambda batches: (
            block.after(trees, binning).stored()
            for block in Block.read(batches, binning)
        ),
        _BLOCK_SCHEMA,
    )


@dataclass
class CandidateTree:
    """The current estimate of a tree, with its row subsampling parameters and sampled feature indices."""

    tree: Node
    features: Sequence[int]
    row_share: float
    multiplier: int

    def draws(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return this tree's row subsample mask. The odd multiplier rehashes rows independently of partitioning."""
        return row_hashes * np.uint64(self.multiplier) <= np.uint64(
            min(int(self.row_share * 2**64), 2**64 - 1)
        )

    def tally(self, block: Block, binning: Binning, depth: int) -> np.ndarray:
        """Return the sampled rows' histogram, flattened from (feature, count/residual sum, node at ``depth``, bin)."""
        pruned = self.tree.cut_at(depth)
        n_nodes = len(pruned.leaves())
        offsets = (
            np.maximum(
                binning.route(pruned, block.bins),
                ~self.draws(block.row_hashes) * n_nodes,
            )
            * binning.n_bins
        )
        size = n_nodes * binning.n_bins
        cells = (offsets + block.bins[feature_idx] for feature_idx in self.features)
        weights = None, block.residuals
        return np.concatenate(
            [
                np.bincount(cell, weight, size)[:size]
                for cell in cells
                for weight in weights
            ]
        )


def _sum_by_slot(partials: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for slot, sums in partials:
        totals[slot] = totals[slot] + sums if slot in totals else sums
    return totals


def _to_arrow(totals: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if totals:
        yield pa.record_batch(
            {
                "slot": pa.array(totals, pa.int32()),
                "sums": list(map(bytes, totals.values())),
            }
        )


def _from_arrow(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        yield from zip(
            batch["slot"].to_pylist(), map(np.frombuffer, batch["sums"].to_pylist())
        )


def histograms(
    blocks: DataFrame,
    n_tasks: int,
    binning: Binning,
    pending_trees: Sequence[Node],
    candidates: Sequence[CandidateTree],
    depth: int,
    evaluate: Callable[[CandidateTree, np.ndarray], Result],
) -> list[Result]:
    """Build all candidate trees' histograms in a single pass and return the result of ``evaluate`` for each.

    A histogram covers the candidate's sampled rows and has the axes (feature, node at ``depth``, count/residual sum,
    bin). ``evaluate`` runs in the task that does the final merge, so no histogram is collected to the driver.

    ``pending_trees`` have not yet been subtracted from the residuals in ``blocks``. Each candidate uses the residuals
    left by the preceding candidates. Nodes above ``depth`` need no histogram, as they are sums of their descendants.
    """

    def aggregate_block(block: Block) -> Iterator[np.ndarray]:
        trees_to_apply = pending_trees
        for candidate in candidates:
            block = block.after(trees_to_apply, binning)
            trees_to_apply = [candidate.tree]
            yield candidate.tally(block, binning, depth)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_arrow(
            _sum_by_slot(
                pair
                for block in Block.read(batches, binning)
                for pair in enumerate(aggregate_block(block))
            )
        )

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = {
            slot: evaluate(
                candidates[slot],
                sums.reshape(
                    len(candidates[slot].features), 2, -1, binning.n_bins
                ).swapaxes(1, 2),
            )
            for slot, sums in _sum_by_slot(_from_arrow(batches)).items()
        }
        yield pa.record_batch({"results": [pickle.dumps(results)]})

    partials = blocks.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        shuffled = partials.withColumn("origin", spark_partition_id()).repartition(
            n_tasks, "slot", "origin"
        )
        partials = shuffled.mapInArrow(
            lambda batches: _to_arrow(_sum_by_slot(_from_arrow(batches))),
            _HISTOGRAM_SCHEMA,
        )
    by_candidate = partials.repartitionById(
        math.ceil(len(candidates) / DRAFTS_PER_TASK), "slot"
    )
    result_rows = by_candidate.mapInArrow(
        evaluate_partition, "results binary"
    ).collect()
    results = {
        slot: result
        for row in result_rows
        for slot, result in pickle.loads(row.results).items()
    }
    return [results[slot] for slot in range(len(candidates))]
