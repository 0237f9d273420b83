"""What the jobs in :mod:`tripgauge.plans.reports` return, in plain DuckDB SQL. The tests compare the two."""

from tripgauge.plans.labels_sql import LABELLED_TRIPS, RAW_AND_CLEAN_TRIPS
from tripgauge.plans.scoring_sql import RATED_TRIPS, add_predictions_sql

DAILY_REPORT = f"""
SELECT min_time::DATE AS trip_date, count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles,
       sum(duration) AS total_hours,
       sum(brakes_10) FILTER (rate_10 IS NOT NULL) / sum(duration) FILTER (rate_10 IS NOT NULL) AS brakes_10_per_hour,
       avg(max_fuel_level - min_fuel_level) AS mean_fuel_drop, avg(aggressiveness_score) AS mean_score
FROM ({LABELLED_TRIPS})
GROUP BY trip_date
"""

VEHICLE_SCORECARD = f"""
SELECT vehicle_id, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips, sum(duration) AS total_hours,
       sum(aggressiveness_score)::DOUBLE / count(aggressiveness_score) AS mean_score,
       avg(prediction) AS mean_prediction, max(prediction) AS max_prediction,
       CASE WHEN mean_score IS NOT NULL THEN rank() OVER (ORDER BY mean_score DESC NULLS LAST) END AS fleet_rank
FROM ({add_predictions_sql(LABELLED_TRIPS)})
GROUP BY vehicle_id
"""

TOP_TRIPS = f"""
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY prediction DESC, trip_id)::INT AS place,
       trip_id, min_time, max_velocity, prediction
FROM (SELECT vehicle_id, trip_id, min_time, max_velocity, max(prediction) AS prediction
      FROM ({add_predictions_sql(RATED_TRIPS)})
      GROUP BY ALL)
QUALIFY place <= 3
"""

WEEKLY_TRENDS = f"""
WITH trips AS (
    SELECT vehicle_id, trip_id, date_trunc('week', min_time)::DATE AS week_start, max(prediction) AS prediction
    FROM ({add_predictions_sql(RATED_TRIPS)})
    GROUP BY ALL
), weeks AS (
    SELECT vehicle_id, week_start, count(*) AS n_trips, avg(prediction) AS mean_prediction FROM trips GROUP BY ALL
), trends AS (
    SELECT weeks.*, count(prediction) AS n_earlier, avg(prediction) AS earlier_mean
    FROM weeks LEFT JOIN trips
      ON trips.vehicle_id = weeks.vehicle_id AND weeks.week_start - trips.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
SELECT *, n_trips >= 3 AND n_earlier >= 3 AND mean_prediction - earlier_mean >= 20 AS alert FROM trends
"""

LABEL_SHIFTS = f"""
SELECT vehicle_id, count(*) AS n_rows, count(*) FILTER (NOT kept) AS n_dropped,
       count(earlier) FILTER (kept AND later IS NULL) AS n_label_lost,
       count(*) FILTER ((earlier - 1) // 67 <> (later - 1) // 67) AS n_band_changed,
       avg(later - earlier) AS mean_shift, max(abs(later - earlier)) AS max_abs_shift
FROM (
    SELECT vehicle_id, kept, raw_aggressiveness_score AS earlier, clean_aggressiveness_score AS later
    FROM ({RAW_AND_CLEAN_TRIPS})
)
GROUP BY vehicle_id
"""
