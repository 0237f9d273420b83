"""Test that shard sizes stay bounded under data skew, with a third of all rows sharing one hot key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tripgauge.llm import nearest, packing
from tripgauge.llm.shards import with_shard


def make_skewed_df(spark, n_rows, hot_key):
    """Create a DataFrame where ``key`` is ``hot_key`` for every third row and equals ``id`` otherwise."""
    return spark.range(n_rows).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(hot_key)
    )


@pytest.mark.parametrize("key", [-1, None])
def test_only_hot_key_rows_are_redistributed(spark, key):
    sharded_df = with_shard(make_skewed_df(spark, 3000, key), xxhash64("key"), 10, 300)
    assert sorted(row.id for row in sharded_df.collect()) == list(range(3000))
    assert sharded_df.groupBy("shard").count().agg(F.max("count")).first()[0] < 400
    assert (
        sharded_df.filter("id % 3 > 0 AND shard <> pmod(xxhash64(key), 10)").count()
        == 0
    )


def test_chunks_with_null_doc_ids_are_packed_in_balanced_groups(spark):
    chunks_df = make_skewed_df(spark, 3000, None).selectExpr(
        "key AS doc_id", "0 AS piece", "512L AS length"
    )
    packed_df = packing.pack(chunks_df, group_pieces=300).checkpoint()
    assert packed_df.select("sequence_id", "offset").dropna().distinct().count() == 3000
    assert (
        packed_df.groupBy(col("sequence_id") % 10)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


def test_vectors_with_duplicate_ids_are_indexed_in_balanced_shards(spark):
    vectors_df = make_skewed_df(spark, 900, 0).selectExpr(
        "key AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    shard_sizes = [
        size
        for size, in nearest.build_hnsw_index(vectors_df, shard_rows=150)
        .select(F.size("members"))
        .collect()
    ]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 220
