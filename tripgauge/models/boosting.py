"""Gradient-boosted regression trees with squared error loss, fitted by repeated aggregation over the training rows.

This is stochastic gradient boosting (Friedman, 2002) with histogram-based splits and a learned default direction for
missing values (Chen and Guestrin, 2016). Each tree is fitted to the residuals of all earlier trees. MLlib's
``GBTRegressor`` doesn't support missing values, warm starts or early stopping with patience.

Growing one level per pass would take 3,000 passes for the production model. Instead, each pass speculatively builds
histograms for several *candidate* trees, each on the residuals of the preceding candidates, and then regrows every
candidate from its histograms. A tree is final only if its histograms are still valid: no preceding candidate has
changed, nor have any of its own upper splits. The rest become improved candidates for the next pass. The lookahead
affects the number of passes, but never the fitted model.

Candidates are grown in the tasks that aggregate their histograms, so only trees are collected to the driver.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, rint, sqrt, when

from tripgauge.columns import TRIP_KEYS
from tripgauge.functions.values import seeded_sort_key
from tripgauge.models.ensemble import Node, TreeEnsemble
from tripgauge.models.registry import ModelError
from tripgauge.models.scoring import with_prediction
from tripgauge.models.tallies import (
    BLOCK_ROWS,
    Binning,
    CandidateTree,
    update_block_residuals,
    histograms,
    pack_blocks,
)
from tripgauge.operators.features import replace_zeros_with_null
from tripgauge.operators.ranking import get_values_at_positions, with_row_ids
from tripgauge.settings import Boosting
from tripgauge.sources.storage import materialize

# Pickle the tree grower and its settings by value, like the model, when sending them to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[Boosting.__module__])

MAX_TASK_ROWS = 2_000_000
# Trees per stage. After each stage, the materialized residuals are updated and the errors are logged.
STAGE_TREES = 50
# Lookahead limits for one pass: rows per task times candidate trees, and the number of nodes with histograms.
AHEAD_ROWS = 2_000_000
AHEAD_NODES = 256
MIN_GAIN = 1e-6

log = logging.getLogger(__name__)


def fit(
    train: DataFrame,
    features: Sequence[str],
    settings: Boosting,
    start: TreeEnsemble | None = None,
    valid: DataFrame | None = None,
) -> TreeEnsemble:
    """Fit a model to ``label``, starting from its mean or warm-starting from ``start``, whose trees are unchanged.

    If ``valid`` is given, train and validation RMSE are logged during the fit. Validation rows never affect the trees.
    """
    *_, model = boost(train, features, settings, start, valid)
    return model


def boost(
    train: DataFrame,
    features: Sequence[str],
    settings: Boosting,
    start: TreeEnsemble | None = None,
    valid: DataFrame | None = None,
) -> Iterator[TreeEnsemble]:
    """Like :func:`fit`, but yield the model every ``STAGE_TREES`` trees so the caller can monitor it or stop early."""
    train = with_row_ids(train)
    n_rows, mean_label, max_abs_label = train.agg(
        F.count("*"), avg("label"), F.max(F.abs("label"))
    ).first()
    if not n_rows:
        raise ModelError("There are no rows to train on")
    model = start or TreeEnsemble(mean_label, tuple(features))
    grower = _TreeGrower(
        _compute_quantile_bins(train, features, settings.max_bins),
        settings,
        2.0 ** (math.frexp(max_abs_label)[1] - 25),
    )

    def encode_rows(df: DataFrame, is_train: bool) -> DataFrame:
        return with_prediction(df, model).select(
            grower.binning.bins().alias("bins"),
            (
                rint((col("label") - col("prediction")) / grower.unit) * grower.unit
            ).alias("residual"),
            seeded_sort_key(settings.seed, "label", *TRIP_KEYS).alias("row_hash"),
            lit(is_train).alias("is_train"),
        )

    parallelism = train.sparkSession.sparkContext.defaultParallelism
    # Every task adds driver overhead in every pass regardless of its size, so give each about one block or more.
    n_tasks = max(
        min(parallelism, math.ceil(n_rows / BLOCK_ROWS) + 1),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )
    encoded_df = (
        encode_rows(train, True)
        if valid is None
        else encode_rows(train, True).union(encode_rows(valid, False))
    )
    blocks_df = materialize(
        pack_blocks(encoded_df.repartition(n_tasks), grower.binning)
    )
    depth = settings.max_depth - 1
    lookahead = max(
        1,
        min(
            max(AHEAD_ROWS * n_tasks // n_rows, settings.max_depth),
            AHEAD_NODES >> depth,
        ),
    )

    rng, candidates, final_trees = (
        np.random.default_rng([settings.seed, len(model.trees)]),
        [],
        [],
    )
    for n_completed in range(0, settings.rounds, STAGE_TREES):
        n_remaining, train_blocks_df = settings.rounds - n_completed, blocks_df.filter(
            "is_train"
        )
        while len(final_trees) < min(STAGE_TREES, n_remaining):
            candidates += [
                grower.draw(rng)
                for _ in range(
                    min(lookahead, n_remaining - len(final_trees)) - len(candidates)
                )
            ]
            regrown = histograms(
                train_blocks_df,
                n_tasks,
                grower.binning,
                final_trees,
                candidates,
                depth,
                grower.regrow,
            )
            n_final = grower.revise(candidates, regrown)
            final_trees, candidates = (
                final_trees + [candidate.tree for candidate in candidates[:n_final]],
                candidates[n_final:],
            )

        stage_trees, final_trees = (
            tuple(final_trees[:STAGE_TREES]),
            final_trees[STAGE_TREES:],
        )
        blocks_df = materialize(
            update_block_residuals(blocks_df, grower.binning, stage_trees)
        )
        model = model.followed_by(TreeEnsemble(0.0, tuple(features), stage_trees))
        if valid is not None:
            errors = blocks_df.agg(
                _masked_rmse(col("is_train")), _masked_rmse(~col("is_train"))
            ).first()
            log.info(
                "Boosting round %d: train RMSE %s, validation RMSE %s",
                n_completed + len(stage_trees),
                *errors,
            )
        yield model


def _masked_rmse(mask: Column) -> Column:
    """Compute the RMSE over the rows of the blocks selected by ``mask``."""
    return sqrt(F.sum(when(mask, col("squares"))) / F.sum(when(mask, col("n_rows"))))


def _compute_quantile_bins(
    train: DataFrame, features: Sequence[str], max_bins: int
) -> Binning:
    """Compute bin thresholds from each feature's exact quantiles.

    Thresholds sit just below the quantiles, so floating-point error in a recomputed mean can't change a trip's bin.
    """
    quantiles = get_values_at_positions(
        replace_zeros_with_null(train, features),
        features,
        lambda n: [1 + i * n // max_bins for i in range(max_bins)],
    )
    thresholds = [
        np.unique(values - 1e-9 * np.abs(values)) for values in quantiles.values()
    ]
    return Binning(
        features,
        np.array(
            [
                np.append(edges, [np.inf] * (max_bins + 1 - len(edges)))
                for edges in thresholds
            ]
        ),
    )


@dataclass(frozen=True)
class _TreeGrower:
    """Grows trees from residual histograms.

    Residuals and weights are quantized to multiples of ``unit``, slightly finer than single precision at the label
    scale. Their sums are exact in double precision, so row order and summation order never break ties between splits.
    """

    binning: Binning
    settings: Boosting
    unit: float

    def draw(self, rng: np.random.Generator) -> CandidateTree:
        n_features = len(self.binning.features)
        sampled_features = rng.permutation(n_features)[
            : max(1, int(self.settings.feature_share * n_features))
        ]
        multiplier = int(rng.integers(2**64, dtype=np.uint64)) | 1
        return CandidateTree(
            Node(),
            sorted(sampled_features.tolist()),
            self.settings.row_share,
            multiplier,
        )

    def revise(
        self, candidates: Sequence[CandidateTree], regrown: Sequence[tuple[tuple, bool]]
    ) -> int:
        """Update each candidate with its tree from :meth:`regrow` and return how many leading candidates are final."""
        n_final, residuals_valid = 0, True
        for candidate, (serialized_tree, is_complete) in zip(candidates, regrown):
            tree = Node.of(serialized_tree)
            n_final += residuals_valid and is_complete
            candidate.tree, residuals_valid = (
                tree,
                residuals_valid and is_complete and tree == candidate.tree,
            )
        return n_final

    def regrow(
        self, candidate: CandidateTree, leaf_histograms: np.ndarray
    ) -> tuple[tuple, bool]:
        """Return the best tree for the histograms, serialized, and whether they were built for exactly its nodes."""
        truncated_tree = candidate.tree.cut_at(self.settings.max_depth - 1)
        node_histograms: dict[int, np.ndarray] = {}
        for leaf_index, path in enumerate(truncated_tree.paths()):
            node_histograms |= {
                id(node): node_histograms.get(id(node), 0)
                + leaf_histograms[:, leaf_index]
                for node in path
            }
        stumps = dict(
            zip(
                node_histograms,
                self._best_stumps(
                    np.array(list(node_histograms.values())), candidate.features
                ),
            )
        )

        def grow(previous: Node, depth: int) -> tuple[Node, bool]:
            node = stumps[id(previous)]
            if node.feature is None or depth == self.settings.max_depth:
                return node, True
            if node.feature != previous.feature:
                return node, False
            # If only the threshold changed, the previous subtrees are still a good approximation.
            (node.less, left_complete), (node.not_less, right_complete) = grow(
                previous.less, depth + 1
            ), grow(previous.not_less, depth + 1)
            is_same_split = (node.threshold, node.missing_is_less) == (
                previous.threshold,
                previous.missing_is_less,
            )
            return node, is_same_split and left_complete and right_complete

        tree, is_complete = grow(truncated_tree, 1)
        return tree.values(), is_complete

    def _best_stumps(
        self, node_histograms: np.ndarray, features: Sequence[int]
    ) -> Iterator[Node]:
        """Yield each node's best split and default direction as a stump, or a leaf if no split reduces the loss."""
        settings = self.settings
        thresholds = self.binning.cuts[features]
        bin_stats = node_histograms.transpose(2, 0, 1, 3)
        parent = bin_stats[:, :, 0].sum(axis=-1)
        cumulative = bin_stats[..., :-1].cumsum(axis=-1)
        left = np.stack([cumulative + bin_stats[..., -1:], cumulative], axis=-1)
        right = parent[..., None, None, None] - left

        def score(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
            return sums**2 / (np.maximum(counts, 1) + settings.l2_penalty)

        def build_leaf(count: float, residual_sum: float) -> Node:
            weight = (
                settings.learning_rate
                * residual_sum
                / (max(count, 1) + settings.l2_penalty)
            )
            return Node(round(weight / self.unit) * self.unit)

        is_valid_split = (
            np.minimum(left[0], right[0]) >= settings.min_leaf_rows
        ) & np.isfinite(thresholds)[..., None]
        for node_index, gains in enumerate(
            is_valid_split
            * (score(*left) + score(*right) - score(*parent)[:, None, None, None])
        ):
            node, best = build_leaf(*parent[:, node_index].tolist()), np.unravel_index(
                gains.argmax(), gains.shape
            )
            if gains[best] > MIN_GAIN:
                node.feature, node.threshold = self.binning.features[
                    features[best[0]]
                ], float(thresholds[best[:2]])
                node.less, node.not_less = (
                    build_leaf(*child[:, node_index, *best].tolist())
                    for child in (left, right)
                )
                node.missing_is_less = bool(best[2] == 0)
            yield node
