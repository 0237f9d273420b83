"""Checkpointing between the phases of shuffle-heavy jobs."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame

from tripgauge.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and release its upstream shuffle files immediately.

    By default, shuffle files remain until garbage collection triggers their cleanup, so a job would need enough disk
    space for all its phases at once.
    """
    conf = df.sparkSession.conf
    # A DataFrame reads this setting at creation, so the session config is overridden only for that step.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with_cleanup_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(with_cleanup_df)


def skew_join_aggregates(
    df: DataFrame, agg_df: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys so that adaptive query execution (AQE) can split skewed keys.

    AQE can't do this when the join reuses the aggregate's shuffle, so the aggregate is checkpointed first.
    """
    return df.join(checkpoint_and_release_shuffles(agg_df), join_keys, how)
