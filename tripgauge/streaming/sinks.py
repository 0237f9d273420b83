"""Idempotent streaming sinks. Micro-batches are stored by batch ID, so a retry overwrites its previous output."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tripgauge.sources.batches import AppendTable, UpsertTable
from tripgauge.streaming.feed import StreamingJob


def append_outputs(
    job: StreamingJob,
    df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    preprocess: Callable[[DataFrame, int], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Cache each micro-batch, apply each transform in ``outputs`` and append to the named table. Returns the tables.

    If given, ``preprocess`` is applied first. It receives the micro-batch and its ID and must return the same columns.
    """
    spark = df.sparkSession
    tables = {
        name: AppendTable(spark, job.path(name), transform(df).schema)
        for name, transform in outputs.items()
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = (
            preprocess(batch_df, batch_id) if preprocess else batch_df
        ).persist()
        try:
            for name, transform in outputs.items():
                tables[name].write(transform(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    job.run(df, append_batch)
    return {name: table.read() for name, table in tables.items()}


def upsert_output(
    job: StreamingJob, aggregates: DataFrame, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert running aggregates into a table, writing only the keys updated by each micro-batch. Returns the table."""
    table = UpsertTable(
        aggregates.sparkSession, job.path(name), aggregates.schema, keys
    )
    job.run(aggregates, table.write, "update")
    return table.read()
