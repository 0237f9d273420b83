"""Table maintenance jobs: compaction and incremental refresh. Each is safe to rerun after an interruption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    spark_partition_id,
    to_date,
)
from pyspark.sql.types import StructType

from tripgauge.columns import SAMPLE_KEYS, TRIP_KEYS
from tripgauge.models.scoring import with_prediction, with_model_version
from tripgauge.operators.corrections import (
    with_null_line,
    get_latest_counts,
    filter_unapplied_counts,
)
from tripgauge.operators.reports import union_with_names
from tripgauge.operators.running import IncrementalTripAggregator
from tripgauge.operators.summaries import create_empty_summaries, union_samples
from tripgauge.operators.trips import build_trip_table, with_brake_rates
from tripgauge.plans import fleet
from tripgauge.sources.batches import AppendTable, UpsertTable
from tripgauge.sources.count_files import check_count_lines, get_valid_lines
from tripgauge.sources.deliveries import (
    FILE_ARRIVALS_SCHEMA,
    get_cumulative_counts_by_month,
    count_arrivals_by_file,
    filter_by_arrival_month,
)
from tripgauge.sources.storage import list_file_versions, is_write_complete, write_table
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.workspace import SettingsOrPath, Workspace, short_hash


def compact_telemetry(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Rewrite the raw samples partitioned by date and sorted to enable data skipping on vehicle and trip filters.

    Returns summary statistics for each written partition.
    """
    workspace = Workspace(spark, data)

    def compact(name: str) -> DataFrame:
        samples = workspace.table(name).withColumn("sample_date", to_date("datetime"))
        sort_cols = ["sample_date", *SAMPLE_KEYS]
        # Unlike hash partitioning, range partitioning splits a skewed day or trip across several files.
        # Including the input partition ID also splits rows with duplicate keys.
        partitioned = samples.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(*sort_cols, "origin")
        sorted_samples = partitioned.drop("origin").sortWithinPartitions(*sort_cols)
        return write_table(
            sorted_samples, workspace.output(f"compacted/{name}"), ["sample_date"]
        )

    compacted = union_with_names(
        "source_name", {name: compact(name) for name in ("trip", "drive")}
    )
    return compacted.groupBy("source_name", "sample_date").agg(
        count("*").alias("n_rows"),
        count_distinct("vehicle_id").alias("n_vehicles"),
        F.min("datetime").alias("min_time"),
        F.max("datetime").alias("max_time"),
    )


def _load_file_arrivals(
    workspace: Workspace, source: str, output_dir: str
) -> DataFrame:
    """Return a source's row counts by file and arrival month, persisting them to avoid recounting files."""
    arrivals = AppendTable(
        workspace.spark,
        f"{output_dir}/arrivals/{source}",
        StructType.fromDDL(FILE_ARRIVALS_SCHEMA),
    )
    files = list_file_versions(workspace.spark, workspace.settings.source_path(source))
    if (
        updated_counts := count_arrivals_by_file(
            workspace.table(source), files, arrivals.last()
        )
    ) is not None:
        arrivals.write(updated_counts, arrivals.next_batch())
    return arrivals.last()


def refresh_trip_table(
    spark: SparkSession, data: SettingsOrPath = None, *, through: date | None = None
) -> DataFrame:
    """Incrementally refresh the stored trip table by arrival month, recomputing only the affected trips.

    A commit log records each processed month with its cumulative sample count. Later runs skip a month unless that
    count has grown, as it does while the month is still open, or the event counts have changed. Months after
    ``through`` are excluded.
    """
    workspace = Workspace(spark, data)
    output_dir = workspace.output("refreshed_trips")
    counts_state = workspace.state_of("accel")
    speed_arrivals = _load_file_arrivals(workspace, "trip", output_dir)
    engine_arrivals = _load_file_arrivals(workspace, "drive", output_dir)
    # Open the tables after counting so that they include every counted file, even while new files are arriving.
    speed = workspace.table("trip")
    engine = workspace.table("drive")
    counts = fleet.counts(workspace)
    aggregator = IncrementalTripAggregator(output_dir, counts, counts_state)
    schema = build_trip_table(create_empty_summaries(speed, engine), counts).schema.add(
        "last_delivery", "date"
    )
    table = UpsertTable(
        spark, f"{output_dir}/trips", schema, TRIP_KEYS, snapshots=False
    )
    log_schema = StructType.fromDDL("month date, n_samples bigint, counts_state string")
    commit_log = AppendTable(spark, f"{output_dir}/deliveries_done", log_schema)

    committed = commit_log.read().collect()
    for month_index, (month, n_samples) in enumerate(
        get_cumulative_counts_by_month(speed_arrivals.union(engine_arrivals)).items()
    ):
        if (month, n_samples, counts_state) in committed or (
            month and through and month > through
        ):
            continue
        samples = union_samples(
            filter_by_arrival_month(month, speed, speed_arrivals),
            filter_by_arrival_month(month, engine, engine_arrivals),
        )
        updated_trips = aggregator.take_in(samples, month_index)
        batch_id = month.year * 100 + month.month if month else 0
        table.write(
            updated_trips.withColumn("last_delivery", lit(month).cast("date")), batch_id
        )
        commit_log.write(
            create_small_dataframe(
                spark, [(month, n_samples, counts_state)], commit_log.schema
            ),
            batch_id,
        )
    return table.read()


def refresh_scores(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Incrementally refresh the stored score table, rescoring only trips with corrected or late-arriving brake counts.

    Trip summaries are stored alongside the scores, so rescoring doesn't reread the raw samples. A commit log records
    a fingerprint of the inputs: new samples invalidate the summaries, and a change to the summaries, the ``accel``
    counts or the model invalidates all scores.
    """
    workspace = Workspace(spark, data)
    model = fleet.load_registered_model(workspace)
    counts = fleet.counts(workspace)
    output_dir = workspace.output("refreshed_scores")
    samples_state = workspace.state_of("trip", "drive")
    path = f"{output_dir}/summaries-{samples_state}"
    summaries = (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else write_table(fleet.build_summaries(workspace), path)
    )

    def score_trips(trip_counts: DataFrame) -> DataFrame:
        scored = with_prediction(
            with_brake_rates(build_trip_table(summaries, trip_counts)), model
        )
        return with_model_version(scored, model).select(
            *TRIP_KEYS, "model_version", "prediction", "status", "line"
        )

    initial_scores = score_trips(
        with_null_line(counts).withColumn("status", lit("kept"))
    )
    scores = UpsertTable(
        spark, f"{output_dir}/scores", initial_scores.schema, ["trip_id"]
    )
    commit_log = AppendTable(
        spark, f"{output_dir}/basis", StructType.fromDDL("basis string")
    )
    fingerprint_rows = [
        (short_hash((samples_state, workspace.state_of("accel"), model)),)
    ]
    if commit_log.last().collect() != fingerprint_rows:
        # Clear the commit log first so that an interrupted rebuild is never treated as complete.
        commit_log.write(create_small_dataframe(spark, [], commit_log.schema), 0)
        scores.replace(initial_scores, scores.next_batch())
        commit_log.write(
            create_small_dataframe(spark, fingerprint_rows, commit_log.schema), 0
        )

    latest_counts = get_latest_counts(
        get_valid_lines(check_count_lines(workspace.table("accel_files")))
    )
    existing = counts.select("trip_id", lit("replaced").alias("status")).distinct()
    changes = (
        filter_unapplied_counts(latest_counts, scores.read())
        .join(existing, "trip_id", "left")
        .fillna({"status": "inserted"})
    )
    scores.write(score_trips(changes), scores.next_batch())
    return scores.read().drop("line")
