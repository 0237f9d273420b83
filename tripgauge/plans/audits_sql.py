"""DuckDB reference queries for the jobs in :mod:`tripgauge.plans.audits`, used in tests to verify their output."""

from tripgauge.plans.features_sql import STRATIFIED_ROWS
from tripgauge.plans.scoring_sql import RATED_TRIPS, add_predictions_sql, tree_paths_sql

_RMSE = "sqrt(avg((aggressiveness_score - prediction) ** 2))"

MODEL_METRICS = f"""
SELECT model_version, count(prediction) AS n_rows,
       CASE WHEN isfinite(corr(aggressiveness_score, prediction)) THEN corr(aggressiveness_score, prediction) END
           AS pearson_r,
       {_RMSE} AS rmse
FROM saved_models LEFT JOIN ({add_predictions_sql(STRATIFIED_ROWS, "SELECT * FROM saved_models")}) USING (model_version)
GROUP BY model_version
"""

SCORE_CHANGES = f"""
SELECT vehicle_id, count(*) AS n_rows, avg(older) AS mean_previous, avg(newer) AS mean_current,
       avg(abs(newer - older)) AS mean_abs_change, max(abs(newer - older)) AS max_abs_change
FROM (SELECT vehicle_id, arg_min(prediction, model_version) AS older, arg_max(prediction, model_version) AS newer
      FROM ({add_predictions_sql(RATED_TRIPS, "SELECT * FROM saved_models ORDER BY model_version DESC LIMIT 2")})
      GROUP BY input_no, vehicle_id
      HAVING count(*) = 2)
GROUP BY vehicle_id
"""

STRATUM_ERRORS = f"""
SELECT stratum, count(*) AS n_rows, min(aggressiveness_score) AS min_score, max(aggressiveness_score) AS max_score,
       avg(aggressiveness_score) AS mean_score, avg(prediction) AS mean_prediction, {_RMSE} AS rmse
FROM ({add_predictions_sql(STRATIFIED_ROWS)})
GROUP BY stratum
"""

ERRORS_BY_TREES = f"""
{tree_paths_sql(STRATIFIED_ROWS)},
stages AS (
    SELECT DISTINCT tree_no FROM nodes QUALIFY tree_no % 50 = 0 OR tree_no = max(tree_no) OVER ()
), staged AS (
    SELECT input_no, tree_no, aggressiveness_score,
           (SELECT base_score FROM models) + sum(weight) OVER (PARTITION BY input_no ORDER BY tree_no) AS prediction
    FROM paths JOIN inputs USING (input_no)
    WHERE feature IS NULL
)
SELECT tree_no AS n_trees, count(prediction) AS n_rows, avg(prediction) AS mean_prediction, {_RMSE} AS rmse
FROM stages LEFT JOIN staged USING (tree_no)
GROUP BY tree_no
"""
