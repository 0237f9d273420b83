"""Batch jobs that process stored JSON scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tripgauge.functions.json_text import first_non_whitespace_char
from tripgauge.models.scoring import with_record_predictions
from tripgauge.operators.ranking import with_part_no
from tripgauge.plans import fleet
from tripgauge.sources import requests
from tripgauge.sources.storage import materialize, write_json
from tripgauge.workspace import SettingsOrPath, Workspace


def _validate_and_quarantine(workspace: Workspace) -> DataFrame:
    validated = materialize(fleet.load_validated_requests(workspace))
    workspace.publish(requests.rejected_requests(validated), "quarantine/requests")
    return validated


def _load_column_requests(workspace: Workspace) -> DataFrame:
    # Duplicate requests are identical, so non-object payloads can be filtered out before the deduplication shuffle.
    object_requests = workspace.table("scoring_requests").filter(
        first_non_whitespace_char(col("payload")) == "{"
    )
    return requests.check_column_requests(
        requests.deduplicate_requests(object_requests)
    )


def parse_requests(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Parse requests into typed trip records with their position in the payload, and quarantine rejected requests."""
    return requests.explode_request_records(
        _validate_and_quarantine(Workspace(spark, data))
    )


def request_rejects(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the requests that fail validation, with the rejection reason and raw payload."""
    return requests.rejected_requests(
        fleet.load_validated_requests(Workspace(spark, data))
    )


def parse_column_requests(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Parse column-oriented requests, each a JSON object of arrays, into typed trip records."""
    return requests.explode_request_records(
        _load_column_requests(Workspace(spark, data))
    )


def answer_requests(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Build a reply for each request: a JSON array of the current model's scores, in record order.

    Replies are written as JSON Lines, and rejected requests are quarantined.
    """
    workspace = Workspace(spark, data)
    scored = with_record_predictions(
        _validate_and_quarantine(workspace), fleet.load_registered_model(workspace)
    )
    return write_json(requests.build_replies(scored), workspace.output("replies"))


def answer_column_requests(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Build replies for column-oriented requests, matching the output of ``answer_requests`` for the same records.

    Replies are written as JSON Lines, and rejected requests are quarantined.
    """
    workspace = Workspace(spark, data)
    validated = materialize(_load_column_requests(workspace))
    workspace.publish(
        requests.rejected_requests(validated), "quarantine/column_requests"
    )
    scored = with_record_predictions(validated, fleet.load_registered_model(workspace))
    return write_json(
        requests.build_replies(scored), workspace.output("column_replies")
    )


def build_requests(
    spark: SparkSession, data: SettingsOrPath = None, *, max_records: int | None = None
) -> DataFrame:
    """Export the trip table as scoring service payloads, one per vehicle and day.

    Set ``max_records`` to split each group into numbered parts if it may exceed the payload size limit.
    Otherwise, an oversized group fails the job before any payload is built.
    """
    workspace = Workspace(spark, data)
    trips = fleet.build_trips(workspace).withColumn("trip_date", to_date("min_time"))
    group_keys = ["vehicle_id", "trip_date"]
    if max_records is not None:
        trips = with_part_no(trips, group_keys, ["min_time", "trip_id"], max_records)
        group_keys = [*group_keys, "part_no"]
    return workspace.publish(
        requests.to_payloads(materialize(trips), *group_keys), "payloads"
    )
