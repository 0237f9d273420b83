"""Base tables shared by most jobs, derived from a workspace's raw sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgauge.columns import BRAKE_COUNTS, FEATURES, SCORE, TRIP_KEYS
from tripgauge.models.ensemble import TreeEnsemble
from tripgauge.models.registry import load_current_model
from tripgauge.operators.features import PreparedSplits, prepare_model_input
from tripgauge.operators.labels import with_label
from tripgauge.operators.samples import ENGINE_COLUMNS, SPEED_COLUMNS
from tripgauge.operators.splits import with_split
from tripgauge.operators.summaries import summarise_trips
from tripgauge.operators.trips import (
    filter_by_values,
    build_trip_table,
    with_brake_rates,
)
from tripgauge.sources.requests import check_requests, deduplicate_requests
from tripgauge.sources.storage import exists, materialize
from tripgauge.workspace import Workspace


def look_up_min_id(ids: DataFrame, lookup_fn: Callable[..., DataFrame]) -> DataFrame:
    """Look up the minimum id in a single-column DataFrame, or return an empty result if there is none.

    The id is passed to ``lookup_fn`` as a keyword argument named after the column.
    """
    (id_column,) = ids.columns
    min_id = ids.agg(F.min(id_column)).first()[0]
    return lookup_fn().limit(0) if min_id is None else lookup_fn(**{id_column: min_id})


def register_sources(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the three raw sources as temp views and return them. Also register weather (unused by jobs) if present."""
    sources = {name: workspace.table(name) for name in ("trip", "drive", "accel")}
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    if exists(
        workspace.spark, weather_path := workspace.settings.source_path("weather")
    ):
        workspace.spark.read.parquet(weather_path).createOrReplaceTempView("weather")
    return sources


def read_speed_samples(workspace: Workspace) -> DataFrame:
    """Read the raw speed samples."""
    return workspace.table("trip", *SPEED_COLUMNS)


def read_engine_samples(workspace: Workspace) -> DataFrame:
    """Read the raw engine samples."""
    return workspace.table("drive", *ENGINE_COLUMNS)


def counts(
    workspace: Workspace, count_columns: Sequence[str] = BRAKE_COUNTS
) -> DataFrame:
    """Read the event counts per trip id, by default only the hard-brake counts."""
    return workspace.table("accel", "trip_id", *count_columns)


def build_summaries(
    workspace: Workspace, vehicle_id: int | None = None, trip_id: str | None = None
) -> DataFrame:
    """Build trip summaries, pushing the filters down to the scans of both sample tables."""
    filters = {"vehicle_id": vehicle_id, "trip_id": trip_id}
    return summarise_trips(
        filter_by_values(read_speed_samples(workspace), **filters),
        filter_by_values(read_engine_samples(workspace), **filters),
    )


def build_trips(
    workspace: Workspace, vehicle_id: int | None = None, trip_id: str | None = None
) -> DataFrame:
    """Build the trip table, optionally filtered by vehicle or trip."""
    return build_trip_table(
        build_summaries(workspace, vehicle_id, trip_id),
        filter_by_values(counts(workspace), trip_id=trip_id),
    )


def build_rated_trips(
    workspace: Workspace, vehicle_id: int | None = None, trip_id: str | None = None
) -> DataFrame:
    """Build the trip table with hourly brake rates. Each row has all scoring inputs and is independent of other trips."""
    return with_brake_rates(build_trips(workspace, vehicle_id, trip_id))


def build_labelled_trips(workspace: Workspace, *columns: str) -> DataFrame:
    """Return each trip's keys, rates, buckets, label and the given columns. Other columns are pruned before ranking."""
    return with_label(
        build_rated_trips(workspace).select(*TRIP_KEYS, "rate_10", "rate_3", *columns)
    )


def build_training_table(workspace: Workspace) -> DataFrame:
    """Return the keys, the ten features and the label of every trip."""
    return build_labelled_trips(workspace, *FEATURES).select(
        *TRIP_KEYS, *FEATURES, SCORE
    )


def build_splits(workspace: Workspace, *columns: str) -> DataFrame:
    """Return the labelled trips with the given columns and their assigned stratum and split."""
    labelled = build_labelled_trips(workspace, *columns).select(
        *TRIP_KEYS, *columns, SCORE
    )
    return with_split(labelled, workspace.settings.boosting.seed)


def build_prepared_splits(workspace: Workspace) -> PreparedSplits:
    """Build the model input, materialized because training and evaluation read it repeatedly."""
    return prepare_model_input(materialize(build_splits(workspace, *FEATURES)))


def load_registered_model(workspace: Workspace) -> TreeEnsemble:
    """Load the current model from the ``saved_models`` source."""
    return load_current_model(workspace.table("saved_models"))


def load_validated_requests(workspace: Workspace) -> DataFrame:
    """Load the deduplicated scoring requests, each with its records or its rejection reason."""
    return check_requests(deduplicate_requests(workspace.table("scoring_requests")))
