"""What the jobs in :mod:`tripgauge.plans.scoring` return, in plain DuckDB SQL. The tests compare the two."""

from tripgauge.columns import BRAKES_3, BRAKES_10, FEATURES
from tripgauge.plans.trips_sql import (
    DERIVED_COUNTS,
    DURATION,
    FIRST_VEHICLE_TRIPS,
    TRIP_SUMMARIES,
    TRIP_TABLE,
)

CURRENT_MODEL = "SELECT * FROM saved_models ORDER BY model_version DESC LIMIT 1"

_FEATURE_VALUE = "nullif(CASE feature {} END, 0)".format(
    " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
)


def add_rates_sql(trips: str) -> str:
    """Trips with their duration and brake rates, and the threshold-10 rate in place of its count."""
    return f"""
    SELECT * REPLACE (rate_10 AS {BRAKES_10}), {BRAKES_10} AS brakes_10
    FROM (SELECT *, {DURATION} AS duration, {BRAKES_10} / nullif(duration, 0) AS rate_10,
                 {BRAKES_3} / nullif(duration, 0) AS rate_3
          FROM ({trips}))
    """


def tree_paths_sql(rows: str, models: str = CURRENT_MODEL) -> str:
    """A WITH clause of numbered ``inputs``, ``models``, their ``nodes``, and the ``paths`` that inputs take."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no FROM ({rows})),
    models AS ({models}),
    nodes AS MATERIALIZED (SELECT model_version, unnest(nodes, recursive := true) FROM models),
    paths AS (
        SELECT input_no, nodes.*, NULL::VARCHAR AS credited, 0::DOUBLE AS credit FROM inputs, nodes WHERE node_no = 0
        UNION ALL
        SELECT input_no, nodes.*, moves.feature, nodes.weight - moves.weight
        FROM (SELECT input_no, model_version, tree_no, feature, weight,
                     CASE WHEN {_FEATURE_VALUE} IS NULL THEN if_missing
                          WHEN {_FEATURE_VALUE} < threshold THEN if_less ELSE if_not_less END AS node_no
              FROM paths JOIN inputs USING (input_no)) moves
        JOIN nodes USING (model_version, tree_no, node_no)
    )
    """


def add_predictions_sql(rows: str, models: str = CURRENT_MODEL) -> str:
    """Rated trips with the ``model_version`` and ``prediction`` of each of the models."""
    return f"""
    {tree_paths_sql(rows, models)}
    SELECT inputs.*, model_version, base_score + leaves AS prediction
    FROM (SELECT input_no, model_version, sum(weight ORDER BY tree_no) AS leaves
          FROM paths WHERE feature IS NULL GROUP BY ALL)
    JOIN inputs USING (input_no) JOIN models USING (model_version)
    """


RATED_TRIPS = add_rates_sql(TRIP_TABLE)

FLEET_SCORES = f"SELECT vehicle_id, trip_id, model_version, prediction FROM ({add_predictions_sql(RATED_TRIPS)})"

_FIRST_TRIP = (
    f"SELECT * FROM ({FIRST_VEHICLE_TRIPS}) QUALIFY trip_id = min(trip_id) OVER ()"
)
FIRST_TRIP_SCORES = f"SELECT vehicle_id, trip_id, model_version, prediction FROM ({add_predictions_sql(add_rates_sql(_FIRST_TRIP))})"

_UNCOUNTED_TRIPS = f"""
SELECT * FROM ({TRIP_SUMMARIES}) JOIN ({DERIVED_COUNTS}) USING (vehicle_id, trip_id) ANTI JOIN accel USING (trip_id)
WHERE moving
"""
UNCOUNTED_SCORES = f"SELECT vehicle_id, trip_id, model_version, prediction FROM ({add_predictions_sql(add_rates_sql(_UNCOUNTED_TRIPS))})"

CALL_SCORE_SUMMARIES = f"""
SELECT call_id, count(prediction) AS n_rows, min(prediction) AS min_prediction, avg(prediction) AS mean_prediction,
       max(prediction) AS max_prediction
FROM (SELECT DISTINCT * FROM scoring_calls) c
LEFT JOIN ({FLEET_SCORES}) s
  ON (c.vehicle_id IS NULL OR c.vehicle_id = s.vehicle_id) AND (c.trip_id IS NULL OR c.trip_id = s.trip_id)
GROUP BY call_id
"""

SCORE_CONTRIBUTIONS = f"""
{tree_paths_sql(RATED_TRIPS)}
SELECT vehicle_id, trip_id, feature, {_FEATURE_VALUE} AS feature_value, coalesce(total, 0) AS contribution,
       (SELECT base_score FROM models) + (SELECT sum(weight) FROM nodes WHERE node_no = 0) AS bias
FROM (SELECT * FROM inputs, (SELECT unnest(features) AS feature FROM models))
LEFT JOIN (SELECT input_no, credited AS feature, sum(credit) AS total FROM paths GROUP BY 1, 2)
USING (input_no, feature)
"""

_GRID = f"""
WITH names AS (SELECT DISTINCT unnest(features) AS feature FROM ({CURRENT_MODEL})),
known AS (
    SELECT feature, list(value ORDER BY value) AS known
    FROM (SELECT feature, {_FEATURE_VALUE} AS value FROM names, ({RATED_TRIPS})) WHERE value IS NOT NULL
    GROUP BY feature
)
SELECT feature AS varied, 0 AS grid_no, NULL::DOUBLE AS grid_value FROM names
UNION ALL
SELECT feature, number::INT, known[(number * len(known) + 9) // 10] FROM known, range(1, 10) numbers(number)
"""

_FEATURE_OVERRIDES = ", ".join(
    f"CASE varied WHEN '{name}' THEN grid_value ELSE {name} END AS {name}"
    for name in FEATURES
)

PARTIAL_DEPENDENCE = f"""
SELECT varied AS feature, grid_no, grid_value, count(prediction) AS n_rows, avg(prediction) AS mean_prediction
FROM ({_GRID})
LEFT JOIN ({add_predictions_sql(f"SELECT varied, grid_no, {_FEATURE_OVERRIDES} FROM ({RATED_TRIPS}), ({_GRID})")}) USING (varied, grid_no)
GROUP BY ALL
"""
