"""Model registry: a Parquet table with one row per version. The highest version is the current one."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, lit, when

from tripgauge.models.ensemble import Node, TreeEnsemble
from tripgauge.sources.schemas import SCHEMAS
from tripgauge.sources.storage import exists, write_parquet
from tripgauge.sources.tables import read_source, create_small_dataframe

# Every scoring task gets a copy of the model. At this limit (70,000 trees of depth 3), a copy takes about 60 MB.
MAX_MODEL_NODES = 1_000_000


class ModelError(ValueError):
    """Raised when a model can't be found, loaded or fitted."""


def _deserialize_trees(nodes: pa.StructArray) -> tuple[Node, ...]:
    """Rebuild a model's trees from its node records."""
    rows = {
        (row.tree_no, row.node_no): row
        for row in pa.Table.from_struct_array(nodes).to_pandas().itertuples()
    }

    def build_node(tree_no: int, node_no: int) -> Node:
        row = rows[tree_no, node_no]
        if not isinstance(row.feature, str):
            return Node(row.weight)
        children = build_node(tree_no, row.if_less), build_node(
            tree_no, row.if_not_less
        )
        return Node(
            row.weight,
            row.feature,
            row.threshold,
            row.if_missing == row.if_less,
            *children,
        )

    return tuple(
        build_node(tree_no, 0) for tree_no, node_no in sorted(rows) if node_no == 0
    )


def _serialize_trees(trees: Sequence[Node]) -> Iterator[dict]:
    """Yield one record per node, numbered in breadth-first order within each tree."""
    for tree_no, tree in enumerate(trees, start=1):
        nodes = [tree]
        for node_no, node in enumerate(nodes):
            row = {"tree_no": tree_no, "node_no": node_no, "weight": node.weight}
            if node.feature is not None:
                left_no, right_no = len(nodes), len(nodes) + 1
                nodes += [node.less, node.not_less]
                row |= {
                    "feature": node.feature,
                    "threshold": node.threshold,
                    "if_less": left_no,
                    "if_not_less": right_no,
                }
                row["if_missing"] = left_no if node.missing_is_less else right_no
            yield row


def load_latest_models(registry_df: DataFrame, limit: int) -> list[TreeEnsemble]:
    """Load up to ``limit`` models, latest first. Oversized models are rejected without collecting their nodes."""
    nodes = when(array_size("nodes") <= MAX_MODEL_NODES, col("nodes"))
    latest = (
        registry_df.withColumn("nodes", nodes)
        .orderBy(desc("model_version"))
        .limit(limit)
        .toArrow()
    )
    models = []
    for row, stored_nodes in zip(
        latest.drop_columns("nodes").to_pylist(), latest["nodes"]
    ):
        version = row["model_version"]
        if not stored_nodes.is_valid:
            raise ModelError(
                f"Model version {version} has more than {MAX_MODEL_NODES} nodes"
            )
        models.append(
            TreeEnsemble(
                row["base_score"],
                tuple(row["features"]),
                _deserialize_trees(stored_nodes.values),
                version,
            )
        )
    return models


def load_current_model(registry_df: DataFrame) -> TreeEnsemble:
    """Load the model with the highest version."""
    models = load_latest_models(registry_df, 1)
    if not models:
        raise ModelError("No model is registered")
    return models[0]


def iter_models(registry_df: DataFrame) -> Iterator[TreeEnsemble]:
    """Yield all models, latest first, loading one at a time."""
    remaining_df = registry_df
    while models := load_latest_models(remaining_df, 1):
        yield models[0]
        remaining_df = registry_df.where(col("model_version") < models[0].version)


def get_latest_version(registry_df: DataFrame) -> int:
    """Return the highest version, or 0 if the registry is empty."""
    return registry_df.agg(F.max("model_version")).first()[0] or 0


def build_registry_row(
    spark: SparkSession,
    model: TreeEnsemble,
    version: int,
    metadata: Mapping[str, object],
) -> DataFrame:
    """Serialize a model as one registry row, storing metadata such as its settings as JSON in ``notes``."""
    now = datetime.now(UTC).replace(tzinfo=None)
    row = (
        version,
        now,
        model.base_score,
        model.features,
        list(_serialize_trees(model.trees)),
    )
    return create_small_dataframe(spark, [row], SCHEMAS["saved_models"]).withColumn(
        "notes", lit(json.dumps(metadata))
    )


class ModelStore:
    """A registry that the library's jobs append to. Its path can be used as an environment's ``saved_models``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def is_empty(self) -> bool:
        return not exists(self.spark, f"{self.path}/*.parquet")

    def table(self) -> DataFrame:
        """Return all stored versions with the ``saved_models`` schema."""
        if self.is_empty():
            return create_small_dataframe(self.spark, [], SCHEMAS["saved_models"])
        return read_source(self.spark, "saved_models", self.path)

    def with_inherited(self, upstream_df: DataFrame) -> DataFrame:
        """Return all stored versions, plus those found only in the registry ``upstream_df``."""
        return self.table().unionByName(
            upstream_df.join(self.table(), "model_version", "left_anti")
        )

    def notes(self) -> dict[int, dict]:
        """Return the metadata of each model saved to this store, keyed by version."""
        if self.is_empty():
            return {}
        notes_df = (
            self.spark.read.parquet(self.path).select("model_version", "notes").dropna()
        )
        return {version: json.loads(notes) for version, notes in notes_df.collect()}

    def load(self) -> TreeEnsemble:
        """Load the most recently saved version."""
        return load_current_model(self.table())

    def save(
        self,
        model: TreeEnsemble,
        metadata: Mapping[str, object],
        upstream_df: DataFrame | None = None,
    ) -> TreeEnsemble:
        """Append a model as the next version and return it as stored. Existing versions are retained.

        Versions found only in the registry ``upstream_df`` are copied too. All rows are written to a single new file,
        so the change is atomic for readers.
        """
        stored_df = self.table()
        inherited_df = (
            stored_df.limit(0)
            if upstream_df is None
            else upstream_df.join(stored_df, "model_version", "left_anti")
        )
        model_df = build_registry_row(
            self.spark,
            model,
            get_latest_version(stored_df.unionByName(inherited_df)) + 1,
            metadata,
        )
        write_parquet(
            model_df.unionByName(inherited_df, allowMissingColumns=True).coalesce(1),
            self.path,
            "append",
        )
        return self.load()
