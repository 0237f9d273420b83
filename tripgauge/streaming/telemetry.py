"""Streaming jobs for raw speed and engine samples."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from tripgauge.columns import SAMPLE_KEYS, TRIP_KEYS, TRIP_TIMES
from tripgauge.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    seconds_between,
    to_instant,
)
from tripgauge.models.scoring import with_prediction
from tripgauge.operators.partitioning import broadcast_if_small, join_with_skew_salting
from tripgauge.operators.reports import union_with_names
from tripgauge.operators.running import IncrementalTripAggregator
from tripgauge.operators.samples import ENGINE_COLUMNS, PAIR_COLUMNS, SPEED_COLUMNS
from tripgauge.operators.summaries import create_empty_summaries, union_samples
from tripgauge.operators.trips import build_trip_table, with_brake_rates
from tripgauge.plans import fleet
from tripgauge.sources.batches import UpsertTable
from tripgauge.sources.storage import materialize
from tripgauge.sources.tiers import TieredTable, build_trip_pushdown_filter
from tripgauge.streaming.feed import StreamingJob
from tripgauge.streaming.sinks import append_outputs, upsert_output
from tripgauge.workspace import SettingsOrPath, Workspace

# Spark's initial watermark is the Unix epoch and drops earlier rows. This shifts all timestamps from year 1 past it.
_TIMESTAMP_OFFSET = timedelta(days=2000 * 366)
_UNION_COLUMNS = (*PAIR_COLUMNS, "received_at", "source_name")


def _is_on_time(max_delay: timedelta) -> Column:
    return coalesce(col("received_at") <= col("datetime") + max_delay, lit(False))


def pair_on_time_samples(
    speed: DataFrame,
    engine: DataFrame,
    max_delay: timedelta,
    n_salts: int = 1,
    is_new: Column | None = None,
) -> DataFrame:
    """Join on-time speed and engine samples, and union the pairs with the late samples, tagged with ``source_name``.

    The inputs must be both static or both streaming. Static inputs may include previously joined samples, so a pair is
    emitted only if at least one side satisfies ``is_new``. Duplicate speed samples are salted across ``n_salts`` tasks.
    Streaming inputs buffer every on-time sample in the state store, which is best suited to small volumes.
    """
    if speed.isStreaming:
        return _join_sample_streams(speed, engine, max_delay, n_salts)
    on_time = _is_on_time(max_delay)
    is_new = lit(True) if is_new is None else is_new
    on_time_speed = speed.filter(on_time).select(
        *SPEED_COLUMNS, is_new.alias("new_speed")
    )
    on_time_engine = engine.filter(on_time).select(
        *ENGINE_COLUMNS, is_new.alias("new_engine")
    )
    pairs = join_with_skew_salting(
        on_time_speed.dropna(subset=list(SAMPLE_KEYS)),
        on_time_engine,
        SAMPLE_KEYS,
        n_salts,
    )
    pairs = pairs.filter(col("new_speed") | col("new_engine")).select(*PAIR_COLUMNS)
    late = union_with_names("source_name", {"trip": speed, "drive": engine}).filter(
        ~on_time
    )
    return pairs.unionByName(late.select(*_UNION_COLUMNS), allowMissingColumns=True)


def _join_sample_streams(
    speed: DataFrame, engine: DataFrame, max_delay: timedelta, n_salts: int
) -> DataFrame:
    """Implement :func:`pair_on_time_samples` as a stream-stream join.

    A sample stays in the join state until the watermark passes its event time. The watermark must be bounded by arrival
    time, or one logger with a clock set in the future would evict all state. Spark uses the minimum of a query's
    watermarks, so the late-sample branches define one on arrival time to cap the global watermark.

    Speed samples with the same join key are salted across ``n_salts`` state partitions, and engine samples are
    replicated to each of them.
    """
    on_time = _is_on_time(max_delay)
    threshold = f"{math.ceil(max_delay.total_seconds()) + 1} seconds"

    def with_watermark(samples: DataFrame, time_col: str, alias: str) -> DataFrame:
        return samples.withColumn(
            alias, to_instant(col(time_col) + _TIMESTAMP_OFFSET)
        ).withWatermark(alias, threshold)

    def select_on_time(samples: DataFrame) -> DataFrame:
        return with_watermark(
            samples.filter(on_time).drop("received_at"), "datetime", "moment"
        )

    def select_late(samples: DataFrame, source: str) -> DataFrame:
        # Referencing the watermarked column prevents Spark from pushing the filter below the watermark.
        within_delay = unix_micros("arrival") <= unix_micros(
            to_instant(col("datetime") + (max_delay + _TIMESTAMP_OFFSET))
        )
        late = with_watermark(samples, "received_at", "arrival").filter(
            ~coalesce(within_delay, lit(False))
        )
        return late.drop("arrival").withColumn("source_name", lit(source))

    # Hashing the input partition ID spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salted = speed.withColumn(
        "salt", pmod(F.hash(spark_partition_id(), *speed.columns), lit(n_salts))
    )
    replicated = (
        select_on_time(engine)
        .drop("datetime")
        .withColumn("salt", explode(lit(list(range(n_salts)))))
    )
    pairs = (
        select_on_time(salted)
        .join(replicated, [*TRIP_KEYS, "moment", "salt"])
        .select(*PAIR_COLUMNS)
    )
    late = select_late(speed, "trip").unionByName(
        select_late(engine, "drive"), allowMissingColumns=True
    )
    return pairs.unionByName(late, allowMissingColumns=True)


def _with_pending_samples(
    samples: DataFrame, batch_id: int, state_dir: str, max_delay: timedelta
) -> DataFrame:
    """Union a micro-batch's samples, flagged ``is_new``, with earlier pending samples for the same trips and dates.

    A sample is buffered in ``state_dir`` only if the other source's next arrival could still be an on-time match.
    """
    is_speed = col("source_name") == "trip"
    arrival = col("received_at")
    joinable = samples.filter(_is_on_time(max_delay)).dropna(subset=list(SAMPLE_KEYS))
    joinable = joinable.withColumn("sample_day", unix_date(to_date("datetime")))
    state_table = TieredTable(
        samples.sparkSession, state_dir, joinable.schema, divided_by="sample_day"
    )

    arrival_aggs = F.max(when(is_speed, arrival)).alias("speed"), F.max(
        when(~is_speed, arrival)
    ).alias("engine")
    trips = materialize(joinable.groupBy(*TRIP_KEYS, "sample_day").agg(*arrival_aggs))
    max_arrivals = [F.max(name).cast("string") for name in ("speed", "engine")]
    n_trips, days, speed_arrival, engine_arrival = trips.agg(
        count("*"), collect_set("sample_day"), *max_arrivals
    ).first()
    other_arrival = (
        when(is_speed, engine_arrival).otherwise(speed_arrival).cast("timestamp_ntz")
    )
    state_table.write(
        joinable.filter(
            other_arrival.isNull() | (other_arrival <= col("datetime") + max_delay)
        ),
        batch_id,
    )

    pending = state_table.read(batch_id, [str(day) for day in days]).filter(
        build_trip_pushdown_filter(trips)
    )
    pending = pending.join(
        broadcast_if_small(trips.select(*TRIP_KEYS), n_trips),
        list(TRIP_KEYS),
        "left_semi",
    )
    new_samples = samples.withColumn("is_new", lit(True))
    return new_samples.unionByName(
        pending.select(*samples.columns, lit(False).alias("is_new"))
    )


def stream_join_telemetry(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    max_delay_hours: float = 24.0,
    n_salts: int = 3,
) -> DataFrame:
    """Join the speed and engine streams, routing late samples to a separate table. Returns the joined pairs.

    Most samples are matched within their own micro-batch. Only those whose allowed lateness extends past it are
    written, once, to a state table. Files must arrive in ``received_at`` order. ``n_salts`` is the number of tasks
    across which a skewed trip's samples with the same timestamp are salted.
    """
    job = StreamingJob(
        Workspace(spark, data), "paired_samples", "trip", "drive", has_state=False
    )
    df = union_with_names(
        "source_name", {name: job.stream(name) for name in job.sources}
    ).select(*_UNION_COLUMNS)
    max_delay = timedelta(hours=max_delay_hours)

    def join_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        samples = _with_pending_samples(
            batch_df, batch_id, job.path("waiting"), max_delay
        )
        speed, engine = (
            samples.filter(col("source_name") == name).drop("source_name")
            for name in job.sources
        )
        return pair_on_time_samples(speed, engine, max_delay, n_salts, col("is_new"))

    is_pair = col("source_name").isNull()
    outputs = {
        "pairs": lambda batch_df: batch_df.filter(is_pair).select(*PAIR_COLUMNS),
        "late": lambda batch_df: batch_df.filter(~is_pair),
    }
    return append_outputs(job, df, outputs, join_batch)["pairs"]


def stream_trip_scores(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Incrementally update each trip's summary and score as samples arrive.

    Late samples are never dropped, so join state is retained indefinitely, in a table instead of Spark's state store.
    """
    workspace = Workspace(spark, data)
    model = fleet.load_registered_model(workspace)
    counts = fleet.counts(workspace)
    job = StreamingJob(workspace, "running_scores", "trip", "drive", has_state=False)
    speed = job.stream("trip")
    engine = job.stream("drive")

    def score(trips: DataFrame) -> DataFrame:
        scored = with_prediction(with_brake_rates(trips), model)
        return scored.select(
            *TRIP_KEYS, "n_samples", *TRIP_TIMES, "avg_velocity", "prediction"
        )

    schema = score(
        build_trip_table(
            create_empty_summaries(speed, engine), counts, keep=["n_samples"]
        )
    ).schema
    scores = UpsertTable(spark, job.path("scores"), schema, TRIP_KEYS)
    aggregator = IncrementalTripAggregator(
        job.path("history"), counts, workspace.state_of("accel")
    )
    job.run(
        union_samples(speed, engine),
        lambda df, batch_id: scores.write(
            score(aggregator.take_in(df, batch_id)), batch_id
        ),
    )
    return scores.read()


def stream_late_samples(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Count late-arriving speed samples per event-time hour, to show when trips are complete enough to score."""
    job = StreamingJob(Workspace(spark, data), "late_samples", "trip")
    delays = job.stream("trip").select(
        hour_start(col("datetime")).alias("window_start"),
        seconds_between(col("datetime"), col("received_at")).alias("delay"),
    )
    hourly_stats = (
        delays.filter(col("delay").isNotNull())
        .groupBy("window_start")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > SECONDS_PER_HOUR).alias("n_over_hour"),
            count_if(col("delay") > 24 * SECONDS_PER_HOUR).alias("n_over_day"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return upsert_output(job, hourly_stats, "hours", ["window_start"])
