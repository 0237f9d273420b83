"""Incrementally written Parquet tables, partitioned by batch ID.

A batch is committed once its write completes, and rewriting it overwrites its partition. A job that retries its last
batch after an interruption therefore neither loses nor duplicates rows. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from tripgauge.sources.storage import list_partition_numbers, write_parquet
from tripgauge.sources.tables import create_small_dataframe

BATCH = "batch"
BATCHES_PER_SNAPSHOT = 32


class AppendTable:
    """A table whose contents are the union of all its batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list_partition_numbers(self.spark, self.path, BATCH)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def last(self) -> DataFrame:
        """Return the rows of the last committed batch, or an empty DataFrame if there is none."""
        return self._scan(self.batches()[-1:]).select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch. The signature matches the ``foreachBatch`` callback."""
        write_parquet(rows.select(*self.schema.names), self._folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self._scan(self._batches_before(before)).select(*self.schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def _batches_before(self, limit: int | None) -> list[int]:
        return [
            batch_id for batch_id in self.batches() if limit is None or batch_id < limit
        ]

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        if not batches:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batches))
        )


class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch replaces all earlier rows with matching keys.

    An upsert writes only the changed rows, regardless of table size, and readers filter out superseded rows. A key
    may have multiple rows, and rows with a null key are never replaced.

    To limit the number of batches readers must merge, a full snapshot is written periodically, after which older
    partitions are no longer read. A job that may rewrite more than its last batch must disable ``snapshots``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshots: bool = True,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.takes_snapshots = snapshots
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._writes_until_snapshot = 0

    def write(self, rows: DataFrame, batch_id: int) -> None:
        # List partitions only when a snapshot may be due, since a long-running stream accumulates many of them.
        if self.takes_snapshots and self._writes_until_snapshot <= 0:
            _, delta_ids = self._parts(batch_id)
            if len(delta_ids) >= BATCHES_PER_SNAPSHOT:
                self._snapshots.write(self.read(before=batch_id), delta_ids[-1])
                delta_ids = []
            self._writes_until_snapshot = BATCHES_PER_SNAPSHOT - len(delta_ids)
        super().write(rows, batch_id)
        self._writes_until_snapshot -= 1

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch that replaces all earlier rows, regardless of key."""
        super().write(rows.limit(0), batch_id)
        self._snapshots.write(rows, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        snapshot_ids, delta_ids = self._parts(before)
        rows = self._scan(delta_ids).unionByName(self._snapshots._scan(snapshot_ids))
        upsert_ids = delta_ids if snapshot_ids else delta_ids[1:]
        if upsert_ids:
            upserts = (
                self._scan(upsert_ids)
                .select(*self.keys, BATCH)
                .distinct()
                .alias("upsert")
            )
            key_conditions = [
                col(f"stored.{key}") == col(f"upsert.{key}") for key in self.keys
            ]
            is_superseded = [
                *key_conditions,
                col(f"stored.{BATCH}") < col(f"upsert.{BATCH}"),
            ]
            rows = rows.alias("stored").join(upserts, is_superseded, "left_anti")
        return rows.select(*self.schema.names)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (as a list, empty if there is none) and the IDs of subsequent batches."""
        snapshot_ids = self._snapshots._batches_before(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._batches_before(before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
