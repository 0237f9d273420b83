"""An LSM-style table with tiered compaction that keeps trip lookups cheap as batches accumulate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripgauge.sources.storage import matches, write_parquet
from tripgauge.sources.tables import create_small_dataframe

RUNS_PER_MERGE = 16
# Parquet skips pages using min/max statistics, so a point lookup reads roughly this many rows per run.
PAGE_ROWS = 256
# Pushing down more IDs than this would skip few pages and make the filter expensive.
MAX_PUSHED_IDS = 512

_PART = "part"


def build_trip_pushdown_filter(trips: DataFrame) -> Column:
    """Build a pushdown predicate on the ``trip_id`` values in ``trips``, or a literal true if there are too many."""

    def build_or_tree(ids: Sequence[str]) -> Column:
        # Use a tree of ORs because Parquet pushdown reduces a long IN list to a min/max range.
        mid = len(ids) // 2
        return (
            build_or_tree(ids[:mid]) | build_or_tree(ids[mid:])
            if mid
            else col("trip_id").isin(list(ids))
        )

    trip_ids = [row.trip_id for row in trips.select("trip_id").head(MAX_PUSHED_IDS + 1)]
    return build_or_tree(trip_ids) if len(trip_ids) <= MAX_PUSHED_IDS else lit(True)


@dataclass(frozen=True)
class TieredTable:
    """A table that stores batches as *runs* sorted by ``trip_id``. Batch IDs must be consecutive and start at 0.

    Every :data:`RUNS_PER_MERGE` runs in a level are compacted into one run in the next level, so a reader scans a
    logarithmic number of runs, determined from the batch ID alone. Rewriting a batch overwrites its run and repeats
    any compactions it triggered; all later batches must then be rewritten too.

    Attributes:
        divided_by: Low-cardinality column to partition each run by. Reads of specific partitions exclude its nulls.
        combine: Function that reduces the merged rows during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    divided_by: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    def write(self, rows: DataFrame, batch_id: int, in_ranges: bool = False) -> None:
        """Write one batch and compact any levels that it fills.

        Set ``in_ranges`` to skip the shuffle if ``rows`` is range-partitioned by ``divided_by`` and ``trip_id``.
        """
        level, run_id = 0, batch_id
        self._write_run(rows, level, run_id, in_ranges)
        while (run_id + 1) % RUNS_PER_MERGE == 0:
            merged = self._scan(
                (level, run_id - offset) for offset in range(RUNS_PER_MERGE)
            )
            level, run_id = level + 1, run_id // RUNS_PER_MERGE
            self._write_run(
                self.combine(merged) if self.combine else merged, level, run_id
            )

    def read(self, before: int, partitions: Sequence[str] = ("*",)) -> DataFrame:
        """Read all batches with an ID below ``before``, pruned to ``partitions`` if the table is partitioned."""
        return self._scan(_iter_runs_before(before), partitions)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan([(0, batch_id)])

    def _folder(self, level: int, run_id: int) -> str:
        return f"{self.path}/level-{level}/run-{run_id}"

    def _write_run(
        self, rows: DataFrame, level: int, run_id: int, in_ranges: bool = False
    ) -> None:
        partition_columns = {_PART: col(self.divided_by)} if self.divided_by else {}
        df = rows.select(*self.schema.names).withColumns(partition_columns)
        sort = df.sortWithinPartitions if in_ranges else df.orderBy
        # Adding a hash to the sort key lets a large trip be split across several tasks.
        df = sort(*partition_columns, "trip_id", F.hash(*self.schema.names))
        options = {"parquet.page.row.count.limit": str(PAGE_ROWS)}
        write_parquet(
            df,
            self._folder(level, run_id),
            partition_by=list(partition_columns),
            options=options,
        )

    def _scan(
        self, runs: Iterable[tuple[int, int]], partitions: Sequence[str] = ("*",)
    ) -> DataFrame:
        partition_glob = (
            f"/{_PART}={{{','.join(partitions)}}}" if self.divided_by else ""
        )
        if not (
            paths := [
                path
                for run in runs
                for path in matches(self.spark, self._folder(*run) + partition_glob)
            ]
        ):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _iter_runs_before(batch_id: int) -> Iterator[tuple[int, int]]:
    """Yield ``(level, run_id)`` for the runs that cover all batches before ``batch_id``.

    Each digit of ``batch_id`` in base :data:`RUNS_PER_MERGE` gives the number of runs at the corresponding level.
    """
    level, n_runs = 0, batch_id
    while n_runs:
        yield from (
            (level, run_id)
            for run_id in range(n_runs - n_runs % RUNS_PER_MERGE, n_runs)
        )
        level, n_runs = level + 1, n_runs // RUNS_PER_MERGE
