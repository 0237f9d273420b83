"""What the jobs in :mod:`tripgauge.plans.steps` return, in plain DuckDB SQL. The tests compare the two."""

from tripgauge.columns import BRAKES_3, BRAKES_10, FEATURES
from tripgauge.plans.features_sql import TRAINING_TABLE
from tripgauge.plans.labels_sql import TRIP_LABELS
from tripgauge.plans.requests_sql import COLUMN_REQUEST_RECORDS, REQUEST_RECORDS
from tripgauge.plans.scoring_sql import FLEET_SCORES, RATED_TRIPS, add_predictions_sql
from tripgauge.plans.trips_sql import TRIP_SUMMARIES, TRIP_TABLE

RAW_SAMPLES = """
SELECT 'trip' AS source_name, * FROM trip UNION ALL BY NAME SELECT 'drive' AS source_name, * FROM drive
"""

ALL_REQUEST_RECORDS = f"""
SELECT 'rows' AS layout, * FROM ({REQUEST_RECORDS}) UNION ALL SELECT 'columns', * FROM ({COLUMN_REQUEST_RECORDS})
"""

_SUMMARIES = f"SELECT * EXCLUDE (moving) FROM ({TRIP_SUMMARIES})"

MOVING_SUMMARIES = f"{_SUMMARIES} WHERE moving"

FIRST_VEHICLE_SUMMARIES = (
    f"{_SUMMARIES} WHERE vehicle_id = (SELECT min(vehicle_id) FROM trip)"
)

FIRST_TRIP_SUMMARIES = f"{_SUMMARIES} WHERE trip_id = (SELECT min(trip_id) FROM accel JOIN trip USING (trip_id))"

COUNTED_TRIPS = f"""
SELECT vehicle_id, trip_id, n_samples, {BRAKES_10}, {BRAKES_3} FROM ({MOVING_SUMMARIES}) JOIN accel USING (trip_id)
"""

TRIPS_BY_MONTH = (
    f"SELECT *, date_trunc('month', min_time)::DATE AS trip_month FROM ({TRIP_TABLE})"
)

TRIP_DURATIONS = (
    f"SELECT vehicle_id, trip_id, min_time, max_time, duration FROM ({RATED_TRIPS})"
)

BRAKE_RATES = f"SELECT vehicle_id, trip_id, rate_10 AS {BRAKES_10}, rate_3 AS {BRAKES_3} FROM ({RATED_TRIPS})"

RATE_BUCKETS = f"SELECT * EXCLUDE (duration, aggressiveness_score) FROM ({TRIP_LABELS})"

LABELS_ONLY = f"SELECT vehicle_id, trip_id, aggressiveness_score FROM ({TRIP_LABELS})"

ANONYMOUS_TRAINING_TABLE = (
    f"SELECT * EXCLUDE (vehicle_id, trip_id) FROM ({TRAINING_TABLE})"
)

MODEL_INPUTS = f"""
SELECT vehicle_id, trip_id, {", ".join(f"nullif({name}, 0) AS {name}" for name in FEATURES)} FROM ({RATED_TRIPS})
"""

PREDICTIONS = f"SELECT * EXCLUDE (input_no, model_version) FROM ({add_predictions_sql(TRAINING_TABLE)})"

PREDICTION_CORRELATION = f"""
SELECT n_rows, CASE WHEN isfinite(r) THEN r END AS pearson_r
FROM (SELECT count(aggressiveness_score) AS n_rows, corr(aggressiveness_score, prediction) AS r FROM ({PREDICTIONS}))
"""

PREDICTION_ERROR = f"""
SELECT count(aggressiveness_score) AS n_rows, sqrt(avg((aggressiveness_score - prediction) ** 2)) AS rmse
FROM ({PREDICTIONS})
"""

RELOADED_SCORES = f"SELECT vehicle_id, trip_id, prediction, prediction AS reloaded_prediction FROM ({FLEET_SCORES})"

DATED_SCORES = f"""
SELECT vehicle_id, trip_id, min_time::DATE AS trip_date, model_version, prediction FROM ({add_predictions_sql(RATED_TRIPS)})
"""
