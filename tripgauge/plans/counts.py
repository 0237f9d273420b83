"""Jobs that ingest CSV files with corrected or previously missing event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgauge.columns import BRAKE_COUNTS
from tripgauge.operators.corrections import (
    with_null_line,
    get_latest_counts,
    filter_unapplied_counts,
)
from tripgauge.plans import fleet
from tripgauge.sources.batches import AppendTable, UpsertTable
from tripgauge.sources.count_files import (
    check_count_lines,
    get_rejected_lines,
    get_valid_lines,
)
from tripgauge.sources.deliveries import bucket_by_arrival_time
from tripgauge.sources.storage import materialize
from tripgauge.workspace import SettingsOrPath, Workspace


def read_count_files(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Parse all delivered files into a table of typed counts, and quarantine invalid lines."""
    workspace = Workspace(spark, data)
    checked_lines = materialize(check_count_lines(workspace.table("accel_files")))
    workspace.publish(get_rejected_lines(checked_lines), "quarantine/count_lines")
    return workspace.publish(
        get_valid_lines(checked_lines).drop("received_at"), "delivered_counts"
    )


def count_file_rejects(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the invalid lines with their rejection reasons, so that senders can fix them."""
    return get_rejected_lines(
        check_count_lines(Workspace(spark, data).table("accel_files"))
    )


def merge_count_files(
    spark: SparkSession, data: SettingsOrPath = None, *, batches: int = 3
) -> DataFrame:
    """Upsert delivered hard-brake counts into a stored count table, initialised from ``accel``.

    Processed files are tracked, so later runs ingest only new ones. A line overwrites stored counts only if it was
    delivered after them, so the result is independent of the order in which files are applied.
    """
    workspace = Workspace(spark, data)
    files = workspace.table("accel_files")
    initial_counts = with_null_line(fleet.counts(workspace))
    target = UpsertTable(
        spark,
        workspace.output("merged_counts/counts"),
        initial_counts.schema,
        ["trip_id"],
    )
    processed_files = AppendTable(
        spark,
        workspace.output("merged_counts/files_done"),
        files.select("file_id").schema,
    )
    if not target.batches():
        target.write(initial_counts, 0)

    pending_files = files.join(processed_files.read(), "file_id", "left_anti")
    checked_lines = materialize(check_count_lines(pending_files))
    quarantine = AppendTable(
        spark,
        workspace.output("merged_counts/quarantine"),
        get_rejected_lines(checked_lines).schema,
    )
    n_buckets, arrival_bucket = bucket_by_arrival_time([pending_files], batches)
    for batch_id, bucket_no in enumerate(
        range(n_buckets), start=max(processed_files.batches(), default=0) + 1
    ):
        lines = checked_lines.filter(arrival_bucket == bucket_no)
        quarantine.write(get_rejected_lines(lines), batch_id)
        target.write(
            filter_unapplied_counts(
                get_latest_counts(get_valid_lines(lines)), target.read(before=batch_id)
            ),
            batch_id,
        )
        processed_files.write(
            pending_files.filter(arrival_bucket == bucket_no), batch_id
        )
    return target.read().select("trip_id", *BRAKE_COUNTS, "line.file_id")
