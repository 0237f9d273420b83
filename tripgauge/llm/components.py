"""Scalable connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tripgauge.llm.checkpoints import (
    checkpoint_and_release_shuffles,
    skew_join_aggregates,
)


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each non-root ``node`` to its ``root``, the minimum of its component.

    The number of iterations is logarithmic in the component size. Adjacency lists are never collected: each node's
    minimum neighbour is pre-aggregated and joined back, and adaptive query execution handles skew in that join.
    """
    edges_df = pairs_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges_df = checkpoint_and_release_shuffles(
        edges_df.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        parents_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
        large_star_df = skew_join_aggregates(edges_df, parents_df, "root", "left")
        large_star_df = checkpoint_and_release_shuffles(
            large_star_df.select(
                "node", coalesce("least", "root").alias("root")
            ).distinct()
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        small_star_df = skew_join_aggregates(
            large_star_df, _get_min_roots(large_star_df), "node"
        )
        small_star_df = small_star_df.select(
            explode(array("node", "root")), "least"
        ).toDF("node", "root")
        edges_df = checkpoint_and_release_shuffles(
            small_star_df.filter(col("node") != col("root")).distinct()
        )
    return edges_df


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("hangs", "end")
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        ((F.max("hangs") == 1) & (count("*") > 1)).alias("is_unsettled")
    )
    return not nodes_df.agg(bool_or("is_unsettled")).first()[0]


def merge_local_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the given edges within a task. Each node's label is the index of its root."""
    labels = labels.copy()
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != (grandparents := labels[labels])).any():
            labels = grandparents
    return labels
