"""An additive ensemble of regression trees, with vectorized inference on batches of rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FeatureBatch:
    """A batch of trips with one array per feature. Missing values (null and 0) are represented as NaN."""

    size: int
    values: Mapping[str, np.ndarray]

    @staticmethod
    def of(features: pa.StructArray) -> FeatureBatch:
        """Build a batch from an Arrow struct array of doubles."""
        columns = [
            column.to_numpy(zero_copy_only=False) for column in features.flatten()
        ]
        values = [np.where(column == 0, np.nan, column) for column in columns]
        return FeatureBatch(len(features), dict(zip(features.type.names, values)))


@dataclass
class Node:
    """A tree node. ``weight`` is the tree's output for a trip that ends here; a node without ``feature`` is a leaf."""

    weight: float = 0.0
    feature: str | None = None
    threshold: float | None = None
    missing_is_less: bool | None = None
    less: Node | None = None
    not_less: Node | None = None

    @staticmethod
    def of(values: tuple) -> Node:
        """Deserialize a tree from the output of :meth:`values`."""
        return Node(*values[:4], *map(Node.of, values[4:]))

    def values(self) -> tuple:
        """Serialize the tree as nested tuples of primitives, which are cheap to transfer."""
        if self.feature is None:
            return (self.weight,)
        children = self.less.values(), self.not_less.values()
        return (
            self.weight,
            self.feature,
            self.threshold,
            self.missing_is_less,
            *children,
        )

    def paths(self) -> list[list[Node]]:
        """Return all paths from this node to a leaf, visiting the ``less`` branch first."""
        if self.feature is None:
            return [[self]]
        return [
            [self, *path]
            for child in (self.less, self.not_less)
            for path in child.paths()
        ]

    def leaves(self) -> list[Node]:
        """Return the leaves in the order of :meth:`paths`."""
        return (
            [self]
            if self.feature is None
            else self.less.leaves() + self.not_less.leaves()
        )

    def cut_at(self, depth: int) -> Node:
        """Return a copy of the tree truncated to ``depth`` levels of splits."""
        if self.feature is None or not depth:
            return Node(self.weight)
        children = self.less.cut_at(depth - 1), self.not_less.cut_at(depth - 1)
        return Node(
            self.weight, self.feature, self.threshold, self.missing_is_less, *children
        )

    def predict(self, batch: FeatureBatch) -> np.ndarray:
        """Return the leaf weight for each trip."""
        return np.array([leaf.weight for leaf in self.leaves()]).take(self.route(batch))

    def route(self, batch: FeatureBatch) -> np.ndarray:
        """Return each trip's index in :meth:`leaves`. Each split is evaluated once per batch, without branching."""
        leaf_indices = iter(
            np.arange(
                n_leaves := len(self.leaves()), dtype=np.min_scalar_type(n_leaves)
            )
        )

        def traverse(node: Node) -> np.ndarray:
            if node.feature is None:
                return next(leaf_indices)
            left = traverse(node.less)
            right = traverse(node.not_less)
            values = batch.values[node.feature]
            # NaN fails both comparisons, so the choice of comparison sets the direction for missing values.
            goes_right = (
                values >= node.threshold
                if node.missing_is_less
                else ~(values < node.threshold)
            )
            return left + goes_right.view(np.uint8) * (right - left)

        return (
            np.zeros(batch.size, np.intp)
            if self.feature is None
            else traverse(self).astype(np.intp)
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """A model whose prediction is ``base_score`` plus the weight of one leaf per tree.

    Trees are summed in order, so a trip's prediction is bitwise identical regardless of batching.
    ``version`` is the model's version in the registry it was loaded from.
    """

    base_score: float
    features: tuple[str, ...]
    trees: tuple[Node, ...] = ()
    version: int | None = None

    @property
    def bias(self) -> float:
        """The prediction before any split: the base score plus all root weights."""
        return self.base_score + sum(tree.weight for tree in self.trees)

    def first_trees(self, n_trees: int) -> TreeEnsemble:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees], version=None)

    def followed_by(self, other: TreeEnsemble) -> TreeEnsemble:
        """Concatenate two ensembles into one that predicts the sum of their predictions."""
        features = tuple(dict.fromkeys(self.features + other.features))
        return TreeEnsemble(
            self.base_score + other.base_score, features, self.trees + other.trees
        )

    def staged(self, batch: FeatureBatch) -> Iterator[np.ndarray]:
        """Yield the predictions after 0, 1, 2 ... trees, reusing one array that is updated in place."""
        predictions = np.full(batch.size, self.base_score, dtype=np.float64)
        yield predictions
        for tree in self.trees:
            predictions += tree.predict(batch)
            yield predictions

    def predict(self, batch: FeatureBatch) -> np.ndarray:
        """Return the predictions of the full ensemble."""
        *_, predictions = self.staged(batch)
        return predictions

    def contributions(self, batch: FeatureBatch) -> np.ndarray:
        """Return each trip's feature contributions: weight changes on its decision paths, summed by split feature."""
        totals = {name: np.zeros(batch.size) for name in self.features}
        for tree in self.trees:
            paths = tree.paths()
            leaf_indices = tree.route(batch)
            path_contributions: dict[str, np.ndarray] = {}
            for index, path in enumerate(paths):
                for node, child in pairwise(path):
                    path_contributions.setdefault(node.feature, np.zeros(len(paths)))[
                        index
                    ] += (child.weight - node.weight)
            for name, contribution in path_contributions.items():
                totals[name] += contribution.take(leaf_indices)
        return np.column_stack([totals[name] for name in self.features])

    def total_responses(
        self, batch: FeatureBatch, grids: Mapping[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        """For each feature and grid value, sum the predictions with the feature set to that value for all trips."""
        totals = {
            name: np.full(len(grid), self.base_score * batch.size)
            for name, grid in grids.items()
        }
        for tree in self.trees:
            baseline_sum = tree.predict(batch).sum()
            split_features = {node.feature for path in tree.paths() for node in path}
            for name, grid in grids.items():
                grid_batch = FeatureBatch(
                    batch.size, {**batch.values, name: grid[:, None]}
                )
                totals[name] += (
                    tree.predict(grid_batch).mean(axis=1) * batch.size
                    if name in split_features
                    else baseline_sum
                )
        return totals
