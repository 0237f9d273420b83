"""Storage utilities for the shared checkpoint directory and tables on Hadoop-compatible file systems."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from tripgauge.settings import SettingsError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def require_shared_path(spark: SparkSession, path: str) -> None:
    """Reject node-local paths on a cluster. An explicit ``file:`` scheme is assumed to point to a shared mount."""
    is_local_disk = _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"
    if (
        is_local_disk
        and not path.startswith("file:")
        and not spark.sparkContext.master.startswith("local")
    ):
        raise SettingsError(
            f"{path} is a local folder; name one that all executors share, or a mount as file:///..."
        )


def file_version() -> Column:
    """Return a struct with the path, size and modification time of each row's source file."""
    return struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")


def list_file_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return the :func:`file_version` of each file in a table without opening the files."""
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(file_version())
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to a target path, which must not exist yet."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def list_partition_numbers(
    spark: SparkSession, base_path: str, key: str, holding: str = "_SUCCESS"
) -> list[int]:
    """Return the sorted values N of the partitions ``base_path/key=N`` that contain a match for the glob ``holding``.

    By default, only fully written partitions are listed.
    """
    file_system, pattern = _resolve_hadoop_path(spark, f"{base_path}/{key}=*/{holding}")
    dir_names = {
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or []
    }
    return sorted(int(name.removeprefix(f"{key}=")) for name in dir_names)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder that goes with the process.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        file_system, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        if not (context.getCheckpointDir() or "").startswith(
            file_system.makeQualified(hadoop_path).toString()
        ):
            context.setCheckpointDir(configured_dir)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tripgauge-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write Parquet with static partition overwrite and a ``_SUCCESS`` marker, regardless of cluster defaults."""
    fixed_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.options(**fixed_options, **(options or {})).parquet(
        path, mode, list(partition_by)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    write_parquet(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines table and return a DataFrame that reads it back."""
    df.write.json(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")
