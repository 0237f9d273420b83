"""DuckDB reference queries that the tests compare against the final output of :mod:`tripgauge.plans.upkeep`."""

from tripgauge.plans.counts_sql import MERGED_COUNTS
from tripgauge.plans.scoring_sql import add_rates_sql, add_predictions_sql
from tripgauge.plans.trips_sql import TRIP_SUMMARIES, TRIP_TABLE

_ALL_SAMPLES = """
SELECT 'trip' AS source_name, vehicle_id, trip_id, datetime, received_at FROM trip
UNION ALL
SELECT 'drive', vehicle_id, trip_id, datetime, received_at FROM drive
"""

DATE_PARTITIONS = f"""
SELECT source_name, datetime::DATE AS sample_date, count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles,
       min(datetime) AS min_time, max(datetime) AS max_time
FROM ({_ALL_SAMPLES})
GROUP BY source_name, sample_date
"""

REFRESHED_TRIPS = f"""
SELECT *
FROM ({TRIP_TABLE})
JOIN (SELECT vehicle_id, trip_id, date_trunc('month', max(received_at))::DATE AS last_delivery
      FROM ({_ALL_SAMPLES})
      GROUP BY vehicle_id, trip_id)
USING (vehicle_id, trip_id)
"""

_CORRECTED_TRIPS = f"SELECT * FROM ({TRIP_SUMMARIES}) JOIN ({MERGED_COUNTS}) USING (trip_id) WHERE moving"

REFRESHED_SCORES = f"""
SELECT vehicle_id, trip_id, model_version, prediction,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN trip_id IN (SELECT trip_id FROM accel) THEN 'replaced'
            ELSE 'inserted' END AS status
FROM ({add_predictions_sql(add_rates_sql(_CORRECTED_TRIPS))})
"""
