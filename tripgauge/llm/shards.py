"""Skew-tolerant hash partitioning of rows into shards that each fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles

# A key is hot if its rows alone would fill more than this fraction of a shard.
HOT_KEY_FRACTION = 0.1


def with_shard(
    df: DataFrame, key_hash: Column, n_shards: int, rows_per_shard: int
) -> DataFrame:
    """Add a ``shard`` column in ``[0, n_shards)`` based on ``key_hash``. Hot keys are salted across all shards.

    The salt is derived from row ids, which are checkpointed first so that task retries assign the same shards.
    """
    hashed = df.select(struct("*").alias("row"), key_hash.alias("key"))
    hot_key_threshold = max(1, HOT_KEY_FRACTION * rows_per_shard)
    if (
        n_shards > 1
        and (
            hot_keys := checkpoint_and_release_shuffles(
                hashed.groupBy("key").count().filter(col("count") > hot_key_threshold)
            )
        ).count()
    ):
        with_row_ids = checkpoint_and_release_shuffles(
            hashed.withColumn("number", monotonically_increasing_id())
        )
        salted_key = when(col("count").isNull(), col("key")).otherwise(
            xxhash64("number")
        )
        hashed = with_row_ids.join(hot_keys, "key", "left").withColumn(
            "key", salted_key
        )
    return hashed.select("row.*", pmod("key", lit(n_shards)).cast("int").alias("shard"))
