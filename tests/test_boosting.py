"""Test gradient boosting against a brute-force reference implementation and MLlib."""

import logging
from dataclasses import replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import avg, col, lit, rand

from tests.support import as_if_large, collect_dicts, collect_sorted_rows, task_metrics
from tripgauge import Boosting
from tripgauge.functions.metrics import rmse
from tripgauge.functions.values import seeded_sort_key
from tripgauge.models import boosting
from tripgauge.models.classifier import fit_classifier, build_feature_stages
from tripgauge.models.ensemble import Node, TreeEnsemble, FeatureBatch
from tripgauge.models.registry import ModelError, ModelStore
from tripgauge.models.scoring import with_prediction
from tripgauge.models.tallies import CandidateTree, histograms
from tripgauge.plans.fleet import build_prepared_splits
from tripgauge.sources.tables import SchemaError, create_small_dataframe
from tripgauge.workspace import Workspace

FEATURES = ("a", "b", "c")
NO_SUBSAMPLING = Boosting(
    rounds=4, learning_rate=0.3, row_share=1.0, feature_share=1.0, max_bins=400
)


@pytest.fixture(scope="module")
def train(spark):
    """Build training data where missing values behave like high values in ``a`` and like low values in ``b``."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        a, b, c = (float(value) for value in rng.integers(-3, 9, 3))
        label = 10 * (a > 4 or a == 0) + 4 * (b > 2) * (c < 3) + rng.normal()
        rows.append((1, str(i), a or None, b, c, label))
    return create_small_dataframe(
        spark,
        rows,
        "vehicle_id long, trip_id string, a double, b double, c double, label double",
    )


def find_leaf(node, row):
    while node.feature is not None:
        value = row[node.feature]
        node = (
            node.less
            if (value < node.threshold if value else node.missing_is_less)
            else node.not_less
        )
    return node


def brute_force_tree(rows, depth, settings, features=FEATURES):
    """Fit a tree to the rows' ``residual`` values by trying every threshold with missing values on either side."""

    def structure_score(subset):
        return sum(row["residual"] for row in subset) ** 2 / (
            len(subset) + settings.l2_penalty
        )

    weight = (
        settings.learning_rate
        * sum(row["residual"] for row in rows)
        / (len(rows) + settings.l2_penalty)
    )
    best_split, best_gain = None, boosting.MIN_GAIN
    for feature in features if depth else ():
        for threshold in sorted({row[feature] for row in rows if row[feature]}):
            for missing_is_less in (True, False):
                child_rows = {True: [], False: []}
                for row in rows:
                    child_rows[
                        row[feature] < threshold if row[feature] else missing_is_less
                    ].append(row)
                gain = (
                    structure_score(child_rows[True])
                    + structure_score(child_rows[False])
                    - structure_score(rows)
                )
                if (
                    min(map(len, child_rows.values())) >= settings.min_leaf_rows
                    and gain > best_gain
                ):
                    best_split, best_gain = (
                        feature,
                        threshold,
                        missing_is_less,
                        child_rows.values(),
                    ), gain
    if best_split is None:
        return Node(weight)
    return Node(
        weight,
        *best_split[:3],
        *[
            brute_force_tree(subset, depth - 1, settings, features)
            for subset in best_split[3]
        ],
    )


def with_residuals(train_df):
    rows = collect_dicts(train_df)
    mean = np.mean([row["label"] for row in rows])
    return [{**row, "residual": row["label"] - mean} for row in rows]


def test_fit_matches_brute_force_boosting(train):
    rows = with_residuals(train)
    for _ in range(NO_SUBSAMPLING.rounds):
        tree = brute_force_tree(rows, NO_SUBSAMPLING.max_depth, NO_SUBSAMPLING)
        for row in rows:
            row["residual"] -= find_leaf(tree, row).weight

    model = boosting.fit(train, FEATURES, NO_SUBSAMPLING)
    residuals = dict(
        collect_sorted_rows(
            with_prediction(train, model).selectExpr("trip_id", "label - prediction")
        )
    )
    assert residuals == pytest.approx(
        {row["trip_id"]: row["residual"] for row in rows}, abs=1e-5
    )


def test_each_tree_matches_brute_force_on_residuals_with_production_settings(
    train, monkeypatch
):
    settings = Boosting(rounds=130)
    candidates = []
    original_draw = boosting._TreeGrower.draw
    monkeypatch.setattr(
        boosting._TreeGrower,
        "draw",
        lambda *args: candidates.append(original_draw(*args)) or candidates[-1],
    )
    model = boosting.fit(train, FEATURES, settings)
    rows = with_residuals(
        train.withColumn(
            "row_hash", seeded_sort_key(settings.seed, "label", "vehicle_id", "trip_id")
        )
    )
    hashes = np.array([row["row_hash"] for row in rows]).view(np.uint64)
    for candidate, tree in zip(candidates, model.trees, strict=True):
        sampled_rows = list(compress(rows, candidate.draws(hashes)))
        expected_tree = brute_force_tree(
            sampled_rows,
            settings.max_depth,
            settings,
            [FEATURES[i] for i in candidate.features],
        )
        expected_weights = [
            find_leaf(expected_tree, row).weight for row in sampled_rows
        ]
        assert [find_leaf(tree, row).weight for row in sampled_rows] == pytest.approx(
            expected_weights, abs=1e-6
        )
        for row in rows:
            row["residual"] -= find_leaf(tree, row).weight


@pytest.mark.parametrize(
    "settings",
    [Boosting(rounds=30), Boosting(rounds=8, learning_rate=0.3, max_depth=5)],
)
def test_lookahead_reduces_passes_without_changing_trees(
    spark, sample_fleet, monkeypatch, settings
):
    splits = build_prepared_splits(Workspace(spark, sample_fleet))
    passes = []
    monkeypatch.setattr(
        boosting, "histograms", lambda *args: passes.append(1) or histograms(*args)
    )
    lookahead_model = boosting.fit(splits.split("train"), splits.features, settings)
    n_lookahead_passes = len(passes)
    monkeypatch.setattr(boosting, "AHEAD_NODES", 1)
    assert (
        boosting.fit(splits.split("train"), splits.features, settings).trees
        == lookahead_model.trees
    )
    assert (
        n_lookahead_passes
        < len(passes) - n_lookahead_passes
        == settings.rounds * settings.max_depth
    )


def test_rmse_is_logged_during_fit_and_validation_rows_do_not_affect_trees(
    train, monkeypatch, caplog
):
    monkeypatch.setattr(boosting, "STAGE_TREES", 2)
    caplog.set_level(logging.INFO, boosting.log.name)
    validation_df = train.withColumn("label", -col("label"))
    for model in boosting.boost(train, FEATURES, NO_SUBSAMPLING, valid=validation_df):
        rmse_expr = rmse(col("label"), col("prediction"))
        rmse_values = [
            with_prediction(df, model).agg(rmse_expr).first()[0]
            for df in (train, validation_df)
        ]
        assert caplog.records[-1].args == pytest.approx(
            (len(model.trees), *rmse_values)
        )
    assert model.trees == boosting.fit(train, FEATURES, NO_SUBSAMPLING).trees


def test_leaf_weights_use_residuals_from_all_previous_trees(train, monkeypatch):
    monkeypatch.setattr(boosting, "STAGE_TREES", 10)
    settings = replace(NO_SUBSAMPLING, rounds=18, learning_rate=0.1, feature_share=0.7)
    model = boosting.fit(train, FEATURES, settings)
    rows = with_residuals(train)
    assert len(model.trees) == 18
    for tree in model.trees:
        assert max(map(len, tree.paths())) <= settings.max_depth + 1
        assert len({node.feature for path in tree.paths() for node in path[:-1]}) <= 2
        for leaf in tree.leaves():
            residuals = [
                row["residual"] for row in rows if find_leaf(tree, row) is leaf
            ]
            assert len(residuals) >= settings.min_leaf_rows
            assert leaf.weight == pytest.approx(
                0.1 * sum(residuals) / (len(residuals) + 1), abs=1e-6
            )
        for row in rows:
            row["residual"] -= find_leaf(tree, row).weight


def test_fit_depends_on_seed_but_not_row_order_or_partitioning(train):
    settings = Boosting(rounds=10, learning_rate=0.1)
    model = boosting.fit(train, FEATURES, settings)
    with as_if_large():
        assert (
            boosting.fit(
                train.orderBy(rand(1)).repartition(7), FEATURES, settings
            ).trees
            == model.trees
        )
    assert boosting.fit(train, FEATURES, replace(settings, seed=1)).trees != model.trees


def test_driver_collects_trees_instead_of_histograms(spark, train, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        model = boosting.fit(train, FEATURES, Boosting(rounds=20))
    assert len(model.trees) == 20
    assert max(task["Result Size"] for task in tasks) < 50_000


def test_histogram_pass_uses_few_tasks_for_small_input(spark, train, monkeypatch):
    task_counts = []

    def histograms_spy(df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return histograms(df, *args)

    monkeypatch.setattr(boosting, "histograms", histograms_spy)
    boosting.fit(train.crossJoin(spark.range(40)), FEATURES, Boosting(rounds=1))
    assert set(task_counts) == {min(2, spark.sparkContext.defaultParallelism)}


def test_block_size_does_not_affect_trees(spark, train, monkeypatch):
    settings = Boosting(rounds=3, learning_rate=0.1)
    model = boosting.fit(train, FEATURES, settings)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("tripgauge.models.tallies.BLOCK_ROWS", 20)
    assert (
        boosting.fit(
            create_small_dataframe(session, collect_dicts(train), train.schema),
            FEATURES,
            settings,
        ).trees
        == model.trees
    )


def test_trees_sample_rows_independently():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=100_000, dtype=np.uint64)
    multipliers = rng.integers(2**63, size=2) * 2 + 1
    first_mask, second_mask = (
        CandidateTree(Node(), FEATURES, 0.75, multiplier).draws(hashes)
        for multiplier in multipliers.astype(np.uint64)
    )
    assert [
        first_mask.mean(),
        second_mask.mean(),
        (first_mask & second_mask).mean(),
    ] == pytest.approx([0.75, 0.75, 0.75**2], abs=0.01)


def test_fit_rejects_empty_input(train):
    with pytest.raises(ModelError):
        boosting.fit(train.filter("false"), FEATURES, NO_SUBSAMPLING)


def test_predicts_mean_label_when_too_few_rows_to_split(train):
    small_df = train.limit(20).withColumn("c", lit(None).cast("double"))
    predictions_df = (
        with_prediction(small_df, boosting.fit(small_df, FEATURES, NO_SUBSAMPLING))
        .select("prediction")
        .distinct()
    )
    assert collect_sorted_rows(predictions_df) == [
        (pytest.approx(small_df.agg(avg("label")).first()[0]),)
    ]


def test_holdout_rmse_is_comparable_to_mllib(spark, sample_fleet):
    splits = build_prepared_splits(Workspace(spark, sample_fleet))
    train_df = splits.split("train")
    holdout_df = splits.split("valid", "test")
    model = boosting.fit(
        train_df, splits.features, Boosting(rounds=40, learning_rate=0.1)
    )
    # MLlib fits each tree to twice the residual, so its step size is half the learning rate.
    regressor = GBTRegressor(
        featuresCol="inputs",
        maxIter=40,
        stepSize=0.05,
        maxDepth=3,
        minInstancesPerNode=16,
    )
    mllib_model = Pipeline(
        stages=[*build_feature_stages(splits.features), regressor]
    ).fit(train_df)

    def compute_rmse(scored_df):
        return scored_df.agg(rmse(col("label"), col("prediction"))).first()[0]

    assert compute_rmse(with_prediction(holdout_df, model)) < 1.02 * compute_rmse(
        mllib_model.transform(holdout_df)
    )


def test_classifier_predicts_only_classes_seen_in_training(train):
    model = fit_classifier(
        train.withColumn("label", lit(0.0)), FEATURES, ["seen", "unseen"], 1, "band"
    )
    assert collect_sorted_rows(model.transform(train).select("band").distinct()) == [
        ("seen",)
    ]


STUMP = TreeEnsemble(
    0.5, ("a",), (Node(0.0, "a", -1.0, True, Node(1.0), Node(2.0)), Node(10.0))
)


def test_null_and_zero_take_missing_branch_and_threshold_is_exclusive():
    batch = FeatureBatch.of(
        pa.array([{"a": value} for value in (-2.0, -1.0, 0.0, -0.0, None, 3.0)])
    )
    assert list(STUMP.predict(batch)) == [11.5, 12.5, 11.5, 11.5, 11.5, 12.5]


def test_scoring_fails_on_missing_feature_column(train):
    with pytest.raises(SchemaError, match="lacks the column.* a;"):
        with_prediction(train.drop("a"), STUMP)


def test_model_store_versions_and_round_trips_models(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.save(STUMP.first_trees(1), {}).version == 1
    assert store.save(STUMP, {}) == replace(STUMP, version=2)
    assert store.table().count() == 2


def test_model_store_rejects_oversized_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tripgauge.models.registry.MAX_MODEL_NODES", 3)
    with pytest.raises(ModelError, match="more than 3 nodes"):
        ModelStore(spark, str(tmp_path / "models")).save(STUMP, {})
