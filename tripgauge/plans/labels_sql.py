"""DuckDB reference queries for the exact jobs in :mod:`tripgauge.plans.labels`, used in tests to verify their output."""

from tripgauge.columns import BRAKES_3, BRAKES_10, SENSOR_FEATURES, TRIP_TIMES
from tripgauge.plans.requests_sql import REQUEST_RECORDS
from tripgauge.plans.scoring_sql import RATED_TRIPS, add_rates_sql
from tripgauge.plans.trips_sql import TRIP_SUMMARIES, TRIP_TABLE


def _ntile_bucket_sql(rate: str, tiebreak_rate: str, partition_by: str = "NULL") -> str:
    return f"""CASE WHEN {rate} IS NOT NULL THEN ntile(100) OVER (
        PARTITION BY {partition_by}, {rate} IS NULL ORDER BY {rate}, vehicle_id, trip_id, {tiebreak_rate} NULLS LAST, row_id
    ) END::INT"""


LABELLED_TRIPS = f"""
SELECT *, perc_hard_brakes_10 + perc_hard_brakes_3 AS aggressiveness_score
FROM (SELECT *, {_ntile_bucket_sql("rate_10", "rate_3")} AS perc_hard_brakes_10,
             {_ntile_bucket_sql("rate_3", "rate_10")} AS perc_hard_brakes_3
      FROM (SELECT *, row_number() OVER () AS row_id FROM ({RATED_TRIPS})))
"""

TRIP_LABELS = f"""
SELECT vehicle_id, trip_id, duration, rate_10, rate_3, perc_hard_brakes_10, perc_hard_brakes_3, aggressiveness_score
FROM ({LABELLED_TRIPS})
"""

BUCKET_BOUNDS = f"""
SELECT rate_name, bucket, count(*) AS n_rows, min(rate) AS min_rate, max(rate) AS max_rate
FROM (SELECT unnest(['rate_10', 'rate_3']) AS rate_name, unnest([perc_hard_brakes_10, perc_hard_brakes_3]) AS bucket,
             unnest([rate_10, rate_3]) AS rate
      FROM ({LABELLED_TRIPS}))
WHERE rate IS NOT NULL
GROUP BY rate_name, bucket
"""


def _bucket_lookup_sql(rate: str) -> str:
    return f"""CASE WHEN {rate} IS NOT NULL THEN coalesce(
        (SELECT min(bucket) FROM bounds WHERE rate_name = '{rate}' AND max_rate >= {rate}),
        (SELECT max(bucket) FROM bounds WHERE rate_name = '{rate}')
    ) END"""


REQUEST_LABELS = f"""
WITH bounds AS MATERIALIZED ({BUCKET_BOUNDS})
SELECT *, perc_hard_brakes_10 + perc_hard_brakes_3 AS aggressiveness_score
FROM (SELECT request_id, record_no, rate_10, rate_3, {_bucket_lookup_sql("rate_10")} AS perc_hard_brakes_10,
             {_bucket_lookup_sql("rate_3")} AS perc_hard_brakes_3
      FROM ({add_rates_sql(REQUEST_RECORDS)}))
"""

MONTHLY_LABELS = f"""
SELECT vehicle_id, trip_id, trip_month, bucket_10 AS perc_hard_brakes_10, bucket_3 AS perc_hard_brakes_3,
       bucket_10 + bucket_3 AS month_score, aggressiveness_score AS fleet_score
FROM (SELECT *, {_ntile_bucket_sql("rate_10", "rate_3", "trip_month")} AS bucket_10,
             {_ntile_bucket_sql("rate_3", "rate_10", "trip_month")} AS bucket_3
      FROM (SELECT *, date_trunc('month', min_time)::DATE AS trip_month FROM ({LABELLED_TRIPS})))
"""


def _fair_bucket_sql(rate: str) -> str:
    n_smaller = f"rank() OVER (ORDER BY {rate} NULLS LAST) - 1"
    return f"CASE WHEN {rate} IS NOT NULL THEN 100 * ({n_smaller}) // count({rate}) OVER () + 1 END::INT"


FAIR_LABELS = f"""
SELECT *, bucket_10 + bucket_3 AS fair_score
FROM (SELECT vehicle_id, trip_id, rate_10, rate_3, {_fair_bucket_sql("rate_10")} AS bucket_10,
             {_fair_bucket_sql("rate_3")} AS bucket_3
      FROM ({RATED_TRIPS}))
"""

_CLEAN_SUMMARIES = f"""
WITH trip AS (
    SELECT * REPLACE (nullif(nullif(velocity, -1), 255) AS velocity) FROM main.trip WHERE datetime::DATE <> '2000-01-01'
), drive AS (
    SELECT * REPLACE (nullif(engine_coolant_temp, -40) AS engine_coolant_temp, nullif(eng_load, 255) AS eng_load,
                      nullif(fuel_level, 102.4) AS fuel_level, nullif(rpm, 16383.75) AS rpm)
    FROM main.drive
)
{TRIP_SUMMARIES}
"""


def _prefixed_labels_sql(table: str) -> str:
    """Build a query for the trip values and label per ``row_id`` in ``table``, prefixed with the table name."""
    prefixed_columns = ", ".join(
        f"{column} AS {table}_{column}" for column in (*TRIP_TIMES, *SENSOR_FEATURES)
    )
    return f"""
    SELECT row_id, {prefixed_columns}, brakes_10 AS {table}_{BRAKES_10}, {BRAKES_3} AS {table}_{BRAKES_3},
           {_ntile_bucket_sql("rate_10", "rate_3")} + {_ntile_bucket_sql("rate_3", "rate_10")} AS {table}_aggressiveness_score
    FROM ({add_rates_sql(f"FROM {table}")})
    """


RAW_AND_CLEAN_TRIPS = f"""
WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({TRIP_TABLE})),
clean AS (
    SELECT summaries.*, row_id, nullif({BRAKES_10}, -1) AS {BRAKES_10}, nullif({BRAKES_3}, -1) AS {BRAKES_3}
    FROM ({_CLEAN_SUMMARIES}) summaries JOIN raw USING (vehicle_id, trip_id)
    WHERE moving
)
SELECT vehicle_id, trip_id, cleaned.row_id IS NOT NULL AS kept, given.* EXCLUDE (row_id), cleaned.* EXCLUDE (row_id)
FROM raw JOIN ({_prefixed_labels_sql("raw")}) given USING (row_id) LEFT JOIN ({_prefixed_labels_sql("clean")}) cleaned USING (row_id)
"""
