"""DuckDB reference queries that the tests use to verify the final outputs of :mod:`tripgauge.streaming.serving`."""

from tripgauge.plans.requests_sql import REJECTED_REQUESTS, SCORED_RECORDS

RECORD_SCORES = f"SELECT request_id, record_no, vehicle_id, trip_id, model_version, prediction FROM ({SCORED_RECORDS})"

HOURLY_REQUESTS = f"""
SELECT date_trunc('hour', r.received_at) AS window_start, count(DISTINCT request_id) AS n_requests,
       count(reason) AS n_rejected, count(prediction) AS n_records, avg(prediction) AS mean_prediction,
       max(prediction) AS max_prediction
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests) r
LEFT JOIN ({REJECTED_REQUESTS}) USING (request_id)
LEFT JOIN ({RECORD_SCORES}) USING (request_id)
GROUP BY window_start
"""

VEHICLE_PROFILES = f"""
SELECT vehicle_id, count(*) OVER w AS n_records, avg(prediction) OVER w AS mean_prediction,
       max(prediction) OVER w AS max_prediction, max_time AS latest_time, prediction AS latest_prediction
FROM ({SCORED_RECORDS})
WHERE vehicle_id IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_id)
QUALIFY row_number() OVER (w ORDER BY max_time DESC NULLS LAST, request_id DESC, record_no DESC) = 1
"""
