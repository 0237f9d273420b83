"""Input sources for streaming jobs: live inbox directories or a replay of stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripgauge.operators.reports import union_with_names
from tripgauge.settings import SettingsError
from tripgauge.sources.deliveries import bucket_by_arrival_time
from tripgauge.sources.schemas import SCHEMAS
from tripgauge.sources.storage import (
    exists,
    is_write_complete,
    move_folder,
    list_partition_numbers,
    write_parquet,
)
from tripgauge.workspace import Workspace

MIN_REPLAY_DELIVERIES = 3
# Larger tables are split into more deliveries so that no single micro-batch overloads the state stores.
REPLAY_ROWS_PER_CORE = 400_000
# Each task writes directly to the delivery partitions until it has this many files open, then sorts the remaining rows.
MAX_OPEN_REPLAY_FILES = 8


@contextmanager
def _with_default_conf(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config value unless the session already sets it."""
    with ExitStack() as cleanup:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
            cleanup.callback(spark.conf.unset, setting)
        yield


class StreamingJob:
    """Manages a streaming job's sources and query. Its checkpoint and outputs go in the output directory ``job``.

    If inboxes are configured for the sources, the job reads files as they arrive there. Otherwise it replays the stored
    tables: a staged copy is split by arrival time into deliveries, which are moved in order into the job's own inbox.
    The number of deliveries scales with table size only for stateful jobs (``has_state``).
    """

    def __init__(
        self, workspace: Workspace, job: str, *sources: str, has_state: bool = True
    ) -> None:
        self.workspace = workspace
        self.job = job
        self.sources = sources
        self.has_state = has_state
        self.is_live = any(name in workspace.settings.inboxes for name in sources)

    def path(self, name: str) -> str:
        """Return a path under the job's output directory."""
        return self.workspace.output(f"{self.job}/{name}")

    def stream(self, source: str) -> DataFrame:
        """Read one of the job's sources as a stream with its declared schema."""
        reader = self.workspace.spark.readStream.schema(SCHEMAS[source])
        settings = self.workspace.settings
        if self.is_live:
            return reader.option(
                "maxFilesPerTrigger", settings.files_per_batch
            ).parquet(settings.inbox_path(source))
        return reader.parquet(self.path(f"replay/inbox/{source}/*"))

    def run(
        self,
        df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch of ``df`` to ``sink``. After a restart, ``sink`` may receive the last batch again."""
        writer = df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.path("checkpoint")
        )
        writer = writer.foreachBatch(sink).trigger(availableNow=True)
        if self.is_live:
            interval = self.workspace.settings.follow_every
            (
                writer.trigger(processingTime=interval) if interval else writer
            ).start().awaitTermination()
        else:
            spark = self.workspace.spark
            for _ in self._deliveries():
                # Start the query with one state store partition per core instead of the default 200.
                with _with_default_conf(
                    spark,
                    "spark.sql.shuffle.partitions",
                    spark.sparkContext.defaultParallelism,
                ):
                    query = writer.start()
                query.awaitTermination()

    def _deliveries(self) -> Iterator[None]:
        """Move each delivery into the inbox and yield. When resuming, yield once first for any unprocessed rows."""
        spark = self.workspace.spark
        staging_dir = self.path("replay/waiting")
        tables = {name: self.workspace.table(name) for name in self.sources}
        if is_write_complete(spark, staging_dir):
            self._check_unchanged(tables)
            yield
        else:
            self._divide(tables, staging_dir)
        for delivery_id in list_partition_numbers(
            spark, staging_dir, "delivery", holding="source=*"
        ):
            for source in self.sources:
                if exists(
                    spark,
                    partition_dir := f"{staging_dir}/delivery={delivery_id}/source={source}",
                ):
                    move_folder(
                        spark,
                        partition_dir,
                        self.path(f"replay/inbox/{source}/{delivery_id}"),
                    )
            yield

    def _check_unchanged(self, tables: Mapping[str, DataFrame]) -> None:
        reader = self.workspace.spark.read.schema("received_at timestamp_ntz")
        n_copied = reader.parquet(self.path("replay"), recursiveFileLookup=True).count()
        if n_copied != sum(table.count() for table in tables.values()):
            raise SettingsError(
                f"The tables have changed since the replay in {self.path('replay')} began. "
                "Choose a new output_dir, or name inboxes to follow sources that grow."
            )

    def _divide(self, tables: Mapping[str, DataFrame], staging_dir: str) -> None:
        n_cores = self.workspace.spark.sparkContext.defaultParallelism
        rows_per_delivery = (
            REPLAY_ROWS_PER_CORE * n_cores if self.has_state else math.inf
        )
        _, delivery_id = bucket_by_arrival_time(
            list(tables.values()), MIN_REPLAY_DELIVERIES, rows_per_delivery
        )
        df = union_with_names("source", tables).withColumn("delivery", delivery_id)
        with _with_default_conf(
            self.workspace.spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            MAX_OPEN_REPLAY_FILES,
        ):
            write_parquet(df, staging_dir, partition_by=["delivery", "source"])
