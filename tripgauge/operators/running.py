"""Incremental updates to the trip table, with support for arbitrarily late and out-of-order samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripgauge.columns import SAMPLE_KEYS, TRIP_KEYS
from tripgauge.operators.partitioning import broadcast_if_small
from tripgauge.operators.summaries import (
    SAMPLE_DATE,
    compute_incremental_totals,
    merge_totals,
    compute_totals_from_moments,
    aggregate_by_moment,
    totals_to_summaries,
)
from tripgauge.operators.trips import build_trip_table
from tripgauge.sources.storage import exists, materialize
from tripgauge.sources.tiers import TieredTable, build_trip_pushdown_filter


def _compute_batch_deltas(
    new_moments: DataFrame, prior_moments: DataFrame, existing_trips: DataFrame
) -> DataFrame:
    """Compute the totals added by new moments. Only ``existing_trips``, which have prior moments, are re-matched."""
    keys = list(TRIP_KEYS)
    existing_deltas = compute_incremental_totals(
        new_moments.join(existing_trips, keys, "left_semi"),
        prior_moments.join(existing_trips, keys, "left_semi"),
    )
    return existing_deltas.unionByName(
        compute_totals_from_moments(new_moments).join(existing_trips, keys, "left_anti")
    )


class IncrementalTripAggregator:
    """Aggregates batches of unioned samples at a cost that scales with batch size rather than history size.

    Each raw sample is shuffled once and never read by later batches. The state directory stores each batch's *moments*
    by date, for matching late-arriving samples, and the deltas to its trips' *totals*. Both, along with a snapshot of
    the counts, are sorted by trip. A batch therefore reads only the dates it has samples for, and a small batch reads
    only the pages containing its trips.

    Args:
        counts_version: Must change whenever the counts do, which triggers a new snapshot.
    """

    def __init__(self, state_dir: str, counts: DataFrame, counts_version: str) -> None:
        self._spark = counts.sparkSession
        self._folder = state_dir
        self._counts = counts
        self._sorted_counts = TieredTable(
            self._spark, f"{state_dir}/counts-{counts_version}", counts.schema
        )

    def take_in(self, samples: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a batch idempotently and return the trip table rows, with ``n_samples``, for the affected trips.

        Batch IDs must be consecutive, starting at 0.
        """
        new_moments = aggregate_by_moment(
            samples.dropna(subset=list(TRIP_KEYS)), by_date=True
        )
        moments_table = TieredTable(
            self._spark,
            f"{self._folder}/moments",
            new_moments.schema,
            divided_by=SAMPLE_DATE,
        )
        moments_table.write(new_moments, batch_id, in_ranges=True)
        new_moments = moments_table.read_batch(batch_id)
        affected_trips = materialize(new_moments.select(*TRIP_KEYS).distinct())
        pushdown_filter, affected_trips = build_trip_pushdown_filter(
            affected_trips
        ), broadcast_if_small(affected_trips)

        def filter_to_affected(df: DataFrame) -> DataFrame:
            join_keys = [key for key in TRIP_KEYS if key in df.columns]
            return df.filter(pushdown_filter).join(
                affected_trips.select(join_keys), join_keys, "left_semi"
            )

        valid_moments = new_moments.dropna(subset=list(SAMPLE_KEYS))
        dates = [
            row[0]
            for row in valid_moments.select(col(SAMPLE_DATE).cast("string"))
            .distinct()
            .collect()
        ]
        prior_moments = moments_table.read(batch_id, dates).filter(pushdown_filter)
        existing_trips = materialize(
            filter_to_affected(prior_moments.select(*TRIP_KEYS).distinct())
        )
        deltas = materialize(
            _compute_batch_deltas(
                valid_moments, prior_moments, broadcast_if_small(existing_trips)
            )
        )
        totals_table = TieredTable(
            self._spark, f"{self._folder}/totals", deltas.schema, combine=merge_totals
        )
        totals_table.write(deltas, batch_id)

        if not exists(self._spark, f"{self._sorted_counts.path}/*/*/_SUCCESS"):
            self._sorted_counts.write(self._counts, 0)
        summaries = totals_to_summaries(
            merge_totals(
                filter_to_affected(totals_table.read(batch_id)).unionByName(deltas)
            )
        )
        return build_trip_table(
            summaries,
            filter_to_affected(self._sorted_counts.read(1)),
            keep=["n_samples"],
        )
