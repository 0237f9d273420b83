"""End-to-end model release pipelines, from raw telemetry to served scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tripgauge.columns import RECORD_KEYS
from tripgauge.models.registry import (
    ModelError,
    ModelStore,
    load_current_model,
    get_latest_version,
)
from tripgauge.plans import fleet
from tripgauge.plans.training import fit_and_report
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.streaming.serving import serve
from tripgauge.workspace import SettingsOrPath, Workspace

RELEASE_TIMES = (datetime(2024, 2, 1), datetime(2024, 3, 1))


def train_register_serve(
    spark: SparkSession, data: SettingsOrPath = None, *, environment: str = "dev"
) -> DataFrame:
    """Train a model, record its metrics, register it as the next version and serve the request stream with it.

    All artifacts are written to ``releases/<version>``, whose registry also includes the previous versions.
    Registration is the last step before serving, so a rerun that finds the registry skips training and resumes serving.
    """
    workspace = Workspace(spark, data, environment)
    saved_models = workspace.table("saved_models")
    release_dir = f"releases/{get_latest_version(saved_models) + 1}"
    registry = ModelStore(spark, workspace.output(f"{release_dir}/registry"))
    if registry.is_empty():
        model, _ = fit_and_report(
            workspace, fleet.build_prepared_splits(workspace), release_dir
        )
        if not model.trees:
            raise ModelError("There are no rows to train on")
        registry.save(model, asdict(workspace.settings.boosting), saved_models)
    return serve(workspace, f"{release_dir}/served", registry.load()).select(
        *RECORD_KEYS, "model_version", "prediction"
    )


def successive_releases(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    times: Sequence[datetime] = RELEASE_TIMES,
    environment: str = "dev",
) -> DataFrame:
    """Release a model at each UTC time, trained on the samples received before it, then serve the request stream.

    Each request is scored by the version that was active when it was received. Requests before the first release use
    the current model in ``saved_models``. Times with no training rows or an existing release are skipped. All releases
    share one registry. Adding a later time registers the next version; because that changes how requests are routed
    to versions, the scores are then written to a new directory.
    """
    workspace = Workspace(spark, data, environment)
    saved_models = workspace.table("saved_models")
    initial_model = fleet.load_registered_model(workspace)
    registry = ModelStore(spark, workspace.output("successive_releases/registry"))
    releases = {
        datetime.fromisoformat(metadata["released"]): version
        for version, metadata in registry.notes().items()
    }
    for time in sorted(set(times) - set(releases)):
        splits = fleet.build_prepared_splits(workspace.as_of(time))
        if not (n_train := splits.split("train").count()):
            continue
        if time < max(releases, default=time):
            raise ModelError(
                f"A release at {time} can't follow that at {max(releases)}"
            )
        model, _ = fit_and_report(
            workspace, splits, f"successive_releases/{time:%Y%m%dT%H%M%S}"
        )
        metadata = asdict(workspace.settings.boosting) | {
            "released": time.isoformat(),
            "n_train": n_train,
        }
        releases[time] = registry.save(model, metadata, saved_models).version

    version_col = col("model_version")
    models = {
        time: load_current_model(registry.table().filter(version_col == version))
        for time, version in releases.items()
    }
    serving_dir = f"successive_releases/served-{max(releases.values(), default=initial_model.version)}"
    train_sizes = [
        (version, metadata["n_train"]) for version, metadata in registry.notes().items()
    ]
    return (
        serve(workspace, serving_dir, initial_model, models)
        .join(
            broadcast(
                create_small_dataframe(
                    spark, train_sizes, "model_version bigint, n_train bigint"
                )
            ),
            "model_version",
            "left",
        )
        .select(*RECORD_KEYS, "model_version", "n_train", "prediction")
    )
