"""Tests that range-partitioned ranking matches a single window over the whole table."""

import math
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    expr,
    lit,
    ntile,
    row_number,
    sequence,
    when,
)

from tests.support import as_if_large, collect_sorted_rows
from tripgauge.functions.search import count_thresholds_below
from tripgauge.operators import ranking
from tripgauge.operators.ranking import ROW_ID


@pytest.fixture(params=[nullcontext, as_if_large], autouse=True)
def table_size(request):
    with request.param():
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return groups of 1 to 450 rows with nulls, signed zeros, infinity and one value in about half of the rows."""
    sizes = [1, 2, 99, 100, 101, 250, 450]
    groups_df = spark.range(1).select(explode(lit(sizes)).alias("size"))
    numbered_df = groups_df.withColumn("number", explode(sequence(lit(1), "size")))
    value = expr(
        "CASE WHEN number % 11 = 0 THEN NULL WHEN number % 4 = 0 THEN -0.0D WHEN number % 2 = 0 THEN 0.0D "
        "WHEN number = 7 THEN double('inf') ELSE hash(number) % 40 / 7 END"
    )
    return ranking.with_row_ids(numbered_df.withColumn("value", value).repartition(5))


@pytest.mark.parametrize("groups", [[], ["size"]])
def test_buckets_equal_ntile(rows, groups):
    sort_keys = {"by_value": col("value"), "by_number": -col("number").cast("double")}
    buckets = ranking.assign_ntiles(
        rows, [[sort_key, ROW_ID] for sort_key in sort_keys.values()], 100, groups
    )
    for bucket, sort_key in zip(buckets, sort_keys.values()):
        window = Window.partitionBy(*groups, sort_key.isNull()).orderBy(
            sort_key, ROW_ID
        )
        comparison_df = rows.select(
            bucket.alias("ours"),
            when(sort_key.isNotNull(), ntile(100).over(window)).alias("wanted"),
        )
        assert all(
            actual == expected
            for actual, expected in collect_sorted_rows(comparison_df)
        )


def test_assign_parts_allows_empty_parts(rows):
    (part,) = ranking.assign_parts(
        rows, [["number"]], lambda n: [0, n // 2, 0, n - n // 2, 0], ["size"]
    )
    part_sizes = Counter(
        collect_sorted_rows(rows.filter("size < 100").select("size", part))
    )
    assert part_sizes == {(1, 3): 1, (2, 1): 1, (2, 3): 1, (99, 1): 49, (99, 3): 50}


def test_positions_equal_row_number(rows):
    expected_df = rows.withColumn(
        "position", row_number().over(Window.orderBy("value", ROW_ID))
    )
    assert collect_sorted_rows(
        ranking.with_position(rows, ["value", ROW_ID])
    ) == collect_sorted_rows(expected_df)


def test_ties_share_a_rank(rows):
    rank = when(
        col("value").isNotNull(),
        F.rank().over(Window.orderBy(desc_nulls_last("value"))),
    )
    assert collect_sorted_rows(
        ranking.with_descending_rank(rows, "rank", "value")
    ) == collect_sorted_rows(rows.withColumn("rank", rank))


def test_duplicate_values_occupy_separate_positions(rows):
    actual = ranking.get_values_at_positions(
        rows, ["value", "size"], lambda n_rows: range(1, n_rows + 1)
    )
    assert actual == {
        name: sorted(
            value for (value,) in collect_sorted_rows(rows.select(name).dropna())
        )
        for name in actual
    }


def test_rows_collected_for_quantiles_do_not_grow_with_duplicates(spark, monkeypatch):
    dataframe_cls = type(spark.range(1))
    row_counts = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        row_counts.append(len(collected := original_collect(df)))
        return collected

    def count_collected_rows(n_rows):
        row_counts.clear()
        assert ranking.compute_exact_quantiles(
            spark.range(n_rows).selectExpr("id % 10 AS value"), ["value"], 2
        ) == {"value": [4]}
        return sum(row_counts)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    assert count_collected_rows(60_000) == count_collected_rows(10)


def test_cut_point_count_below_value_matches_percentile_rank(rows):
    cut_points = ranking.compute_exact_quantiles(rows, ["value"], 100)["value"]
    actual = collect_sorted_rows(
        rows.dropna().select("value", count_thresholds_below(col("value"), cut_points))
    )
    values = [value for value, _ in actual]
    assert cut_points == [
        values[math.ceil(i * len(values) / 100) - 1] for i in range(1, 100)
    ]
    assert all(
        n_below == 100 * values.index(value) // len(values) for value, n_below in actual
    )


def test_empty_table_has_no_quantiles(rows):
    assert ranking.compute_exact_quantiles(rows.filter("false"), ["value"], 10) == {
        "value": []
    }
