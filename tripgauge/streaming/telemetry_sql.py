"""DuckDB reference queries that the tests use to verify the final outputs of :mod:`tripgauge.streaming.telemetry`."""

from tripgauge.plans.scoring_sql import RATED_TRIPS, add_predictions_sql
from tripgauge.plans.trips_sql import PAIRED_SAMPLES, TRIP_SUMMARIES

ON_TIME_PAIRS = f"""
{PAIRED_SAMPLES}
WHERE trip.received_at <= datetime + INTERVAL 24 HOUR AND drive.received_at <= datetime + INTERVAL 24 HOUR
"""

RUNNING_SCORES = f"""
SELECT vehicle_id, trip_id, n_samples, s.min_time, s.max_time, s.avg_velocity, prediction
FROM ({add_predictions_sql(RATED_TRIPS)}) JOIN ({TRIP_SUMMARIES}) s USING (vehicle_id, trip_id)
"""

HOURLY_DELAYS = """
SELECT date_trunc('hour', datetime) AS window_start, count(*) AS n_rows, count(*) FILTER (delay > 3600) AS n_over_hour,
       count(*) FILTER (delay > 86400) AS n_over_day, max(delay) AS max_delay_seconds
FROM (SELECT datetime, (epoch_us(received_at) - epoch_us(datetime)) / 1e6 AS delay FROM trip)
WHERE delay IS NOT NULL
GROUP BY window_start
"""
