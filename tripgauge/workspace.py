"""Job context: the Spark session, an environment's source tables and the output location."""

from __future__ import annotations

import copy
import hashlib
import os
import uuid
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tripgauge.settings import Settings, load_settings
from tripgauge.sources.deliveries import arrived_before
from tripgauge.sources.storage import (
    list_file_versions,
    require_shared_path,
    get_checkpoint_root,
    write_table,
)
from tripgauge.sources.tables import read_source

SettingsOrPath = Settings | str | os.PathLike | None


def short_hash(value: object) -> str:
    """Return a short hash of a value, suitable for use in a directory name."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


class Workspace:
    """Resolves a job's ``data`` and ``environment`` arguments into source tables and output paths.

    ``data`` is a :class:`Settings` instance, ``None`` to load the settings for ``environment``, or a path that
    overrides the environment's ``data_dir``. With a path, outputs are isolated from the environment's ``output_dir``.
    """

    def __init__(
        self, spark: SparkSession, data: SettingsOrPath = None, environment: str = "dev"
    ) -> None:
        self.spark = spark
        self._cutoff: datetime | None = None
        if isinstance(data, Settings):
            self.settings = data
        elif data is None:
            self.settings = load_settings(environment)
        else:
            self.settings = replace(
                load_settings(environment), data_dir=os.fspath(data), output_dir=None
            )

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a source (all declared columns by default), validated against its schema."""
        if self._cutoff is None or name not in ("trip", "drive"):
            return read_source(
                self.spark, name, self.settings.source_path(name), columns
            )
        samples = read_source(self.spark, name, self.settings.source_path(name))
        return samples.filter(arrived_before(self._cutoff)).select(
            *columns or samples.columns
        )

    def as_of(self, cutoff: datetime) -> Workspace:
        """Return a point-in-time copy of the workspace that excludes samples received at or after ``cutoff`` (UTC)."""
        snapshot = copy.copy(self)
        snapshot._cutoff, snapshot._output_dir = cutoff, self._output_dir
        return snapshot

    def state_of(self, *sources: str) -> str:
        """Return a fingerprint that changes whenever a file in these sources is added, removed or rewritten."""
        listings = [
            list_file_versions(self.spark, self.settings.source_path(name))
            for name in sources
        ]
        return short_hash(
            [files.agg(bit_xor(xxhash64("file"))).first()[0] for files in listings]
        )

    def output(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self._output_dir}/{name}"

    def publish(self, df: DataFrame, name: str, *filters: object) -> DataFrame:
        """Write a named output table and return a DataFrame that reads it back.

        If any of the job's ``filters`` is set, a separate directory is used to avoid overwriting the fleet-wide table.
        """
        if any(value is not None for value in filters):
            name = f"selections/{name}-{short_hash(filters)}"
        return write_table(df, self.output(name))

    def model_path(self, name: str) -> str:
        """Return the path where training saves a named model and scoring loads it.

        Without an ``output_dir``, models are shared between jobs with identical settings in the same Spark application.
        """
        if self.settings.output_dir:
            return self.output(f"models/{name}")
        return f"{get_checkpoint_root(self.spark)}/models-{short_hash(self.settings)}/{name}"

    @cached_property
    def _output_dir(self) -> str:
        if not self.settings.output_dir:
            return f"{get_checkpoint_root(self.spark)}/run-{uuid.uuid4().hex}"
        require_shared_path(self.spark, self.settings.output_dir)
        return self.settings.output_dir
