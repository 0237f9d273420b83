"""Streaming jobs for scoring requests. Requests are deduplicated no matter how late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    avg,
    col,
    count,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from tripgauge.columns import RECORD_KEYS, TRIP_KEYS
from tripgauge.functions.times import hour_start
from tripgauge.models.ensemble import TreeEnsemble
from tripgauge.models.scoring import with_record_predictions
from tripgauge.plans import fleet
from tripgauge.sources.requests import (
    check_requests,
    deduplicate_requests,
    rejected_requests,
    build_replies,
    explode_request_records,
)
from tripgauge.streaming.feed import StreamingJob
from tripgauge.streaming.sinks import append_outputs, upsert_output
from tripgauge.workspace import SettingsOrPath, Workspace

_SOURCE = "scoring_requests"

ModelSchedule = Mapping[datetime, TreeEnsemble] | None


def _score_requests(
    job: StreamingJob, model: TreeEnsemble, model_schedule: ModelSchedule = None
) -> DataFrame:
    return with_record_predictions(
        check_requests(deduplicate_requests(job.stream(_SOURCE))), model, model_schedule
    )


def serve(
    workspace: Workspace,
    serving_dir: str,
    model: TreeEnsemble,
    model_schedule: ModelSchedule = None,
) -> DataFrame:
    """Score the request stream, appending scores, replies and rejected requests to tables under ``serving_dir``.

    Each model in ``model_schedule`` replaces the previous one for requests received at or after its release time.
    """

    def select_scores(requests: DataFrame) -> DataFrame:
        records = explode_request_records(requests, "model_version")
        return records.select(*RECORD_KEYS, *TRIP_KEYS, "model_version", "prediction")

    def build_accepted_replies(requests: DataFrame) -> DataFrame:
        return build_replies(requests).filter("accepted").drop("accepted")

    job = StreamingJob(workspace, serving_dir, _SOURCE)
    outputs = {
        "scores": select_scores,
        "replies": build_accepted_replies,
        "quarantine": rejected_requests,
    }
    return append_outputs(job, _score_requests(job, model, model_schedule), outputs)[
        "scores"
    ]


def score_stream(
    spark: SparkSession, data: SettingsOrPath = None, *, environment: str = "dev"
) -> DataFrame:
    """Score incoming requests with the model that is current at job startup. Returns one score per record."""
    workspace = Workspace(spark, data, environment)
    return serve(workspace, "served", fleet.load_registered_model(workspace))


def stream_request_stats(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Maintain hourly scoring service metrics: request, rejection and record counts, and mean and max prediction."""
    workspace = Workspace(spark, data)
    job = StreamingJob(workspace, "request_stats", _SOURCE)
    requests = _score_requests(job, fleet.load_registered_model(workspace))
    predictions = col("records.prediction")
    n_records = F.sum(zeroifnull(array_size(predictions)))
    prediction_sum = F.sum(
        aggregate(predictions, lit(0.0), lambda acc, prediction: acc + prediction)
    )
    hourly_stats = requests.groupBy(
        hour_start(col("received_at")).alias("window_start")
    ).agg(
        count("*").alias("n_requests"),
        count("reason").alias("n_rejected"),
        n_records.alias("n_records"),
        try_divide(prediction_sum, n_records).alias("mean_prediction"),
        F.max(array_max(predictions)).alias("max_prediction"),
    )
    return upsert_output(job, hourly_stats, "hours", ["window_start"])


def stream_vehicle_scores(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Maintain a per-vehicle profile of scored trips with the mean score, max score and latest trip's score."""
    workspace = Workspace(spark, data)
    job = StreamingJob(workspace, "vehicle_scores", _SOURCE)
    records = explode_request_records(
        _score_requests(job, fleet.load_registered_model(workspace))
    ).dropna(subset="vehicle_id")
    latest = F.max(struct("max_time", *RECORD_KEYS, "prediction"))
    profiles = records.groupBy("vehicle_id").agg(
        count("*").alias("n_records"),
        avg("prediction").alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"),
        latest["max_time"].alias("latest_time"),
        latest["prediction"].alias("latest_prediction"),
    )
    return upsert_output(job, profiles, "profiles", ["vehicle_id"])
