"""Per-environment settings: source paths, output locations and model hyperparameters."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import urlparse

import yaml

ENVIRONMENTS = Path(__file__).parent / "environments"


class SettingsError(ValueError):
    """Raised when settings are missing, unreadable or incomplete."""


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. The defaults match the production model.

    Attributes:
        rounds: Number of boosting rounds; each adds one tree.
        learning_rate: Shrinkage factor applied to each leaf's mean residual.
        max_depth: Maximum number of splits from root to leaf.
        min_leaf_rows: Minimum number of sampled rows per leaf.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features sampled for each tree.
        seed: Random seed for row and feature sampling, dataset splits and folds.
        l2_penalty: L2 regularisation. Shrinks small leaves as if each had this many extra rows with zero residual.
        max_bins: Maximum number of candidate split thresholds per feature.
    """

    rounds: int = 1000
    learning_rate: float = 0.01
    max_depth: int = 3
    min_leaf_rows: int = 16
    row_share: float = 0.75
    feature_share: float = 0.8076
    seed: int = 3451
    l2_penalty: float = 1.0
    max_bins: int = 64

    def __post_init__(self) -> None:
        for name in ("rounds", "max_depth", "min_leaf_rows", "max_bins"):
            if getattr(self, name) < 1:
                raise SettingsError(f"{name} must be at least 1")
        for name in ("learning_rate", "row_share", "feature_share"):
            if not 0 < getattr(self, name) <= 1:
                raise SettingsError(f"{name} must be above 0 and at most 1")


@dataclass(frozen=True)
class Settings:
    """Configuration for a single environment.

    Attributes:
        data_dir: Base directory for relative source and inbox paths.
        sources: Path of each source table; defaults to ``<name>.parquet``.
        inboxes: Landing directories for each source's incoming Parquet files. A streaming job reads from its source's
            inbox, or replays the stored table if there is none.
        follow_every: Trigger interval, such as ``"30 seconds"``, at which streaming jobs poll their inboxes
            until stopped. If unset, they process the available data and return.
        files_per_batch: Maximum number of files read from an inbox per micro-batch.
        output_dir: Directory for tables, models and streaming checkpoints. Jobs resume from the state stored there.
            If unset, each run uses a new directory under ``spark.checkpoint.dir``.
        master: Spark master URL for the CLI; omit it when using ``spark-submit``.
        boosting: Hyperparameters for model training.
    """

    data_dir: str
    sources: Mapping[str, str] = field(default_factory=dict)
    inboxes: Mapping[str, str] = field(default_factory=dict)
    follow_every: str | None = None
    files_per_batch: int = 1000
    output_dir: str | None = None
    master: str | None = None
    boosting: Boosting = Boosting()

    def source_path(self, name: str) -> str:
        return self._resolve(self.sources.get(name, f"{name}.parquet"))

    def inbox_path(self, name: str) -> str:
        if name not in self.inboxes:
            raise SettingsError(
                f"A job that follows inboxes needs one for each of its sources; {name!r} has none"
            )
        return self._resolve(self.inboxes[name])

    def _resolve(self, path: str) -> str:
        return path if urlparse(path).scheme else posixpath.join(self.data_dir, path)


def load_settings(environment: str = "dev") -> Settings:
    """Load settings given the name of a bundled environment or the path to a YAML file."""
    is_path = environment.endswith((".yaml", ".yml"))
    file = Path(environment) if is_path else ENVIRONMENTS / f"{environment}.yaml"
    if not file.is_file():
        raise SettingsError(
            f"Unknown environment {environment!r}: there is no file {file}"
        )
    values = yaml.safe_load(file.read_text(encoding="utf-8")) or {}
    try:
        return Settings(
            **{**values, "boosting": Boosting(**values.get("boosting", {}))}
        )
    except TypeError as error:
        raise SettingsError(f"Invalid settings in {file}: {error}") from error
