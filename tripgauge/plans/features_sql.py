"""DuckDB reference queries for the jobs in :mod:`tripgauge.plans.features`, used in tests to verify their output."""

from tripgauge.columns import BRAKES_10, FEATURES
from tripgauge.plans.labels_sql import LABELLED_TRIPS
from tripgauge.plans.requests_sql import REQUEST_RECORDS
from tripgauge.plans.scoring_sql import RATED_TRIPS, add_rates_sql
from tripgauge.plans.trips_sql import TRIP_TABLE

_FEATURE_LIST = ", ".join(FEATURES)
_UNPIVOTED_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{_FEATURE_LIST}]) AS x"
)

TRAINING_TABLE = f"SELECT vehicle_id, trip_id, {_FEATURE_LIST}, aggressiveness_score FROM ({LABELLED_TRIPS})"

STRATIFIED_ROWS = f"""
SELECT *, (10 * (rank() OVER (ORDER BY aggressiveness_score) - 1) // count(*) OVER ())::INT AS stratum
FROM ({TRAINING_TABLE})
WHERE aggressiveness_score IS NOT NULL
"""

SELECTED_FEATURES = f"""
SELECT vehicle_id, trip_id, max_rpm, avg_velocity, max_eng_load, aggressiveness_score,
       'max_rpm,avg_velocity,max_eng_load' AS features_used
FROM ({TRAINING_TABLE})
"""

BAND_CODES = f"""
WITH banded AS (
    SELECT vehicle_id, trip_id, row_number() OVER (ORDER BY vehicle_id, trip_id, aggressiveness_score) AS place,
           CASE WHEN aggressiveness_score <= 67 THEN 'low' WHEN aggressiveness_score <= 134 THEN 'mid'
                ELSE 'high' END AS band
    FROM ({STRATIFIED_ROWS})
)
SELECT vehicle_id, trip_id, band, (dense_rank() OVER (ORDER BY first_place) - 1)::INT AS label_code
FROM (SELECT *, min(place) OVER (PARTITION BY band) AS first_place FROM banded)
"""

VECTOR_ENTRIES = f"""
SELECT vehicle_id, trip_id, unnest([0, 1, 2, 3]) AS feature_no,
       unnest(['max_velocity', 'min_iat', 'braked', 'weekday']) AS feature,
       unnest([nullif(x, 0) FOR x IN [max_velocity, min_iat, ({BRAKES_10} > 0)::DOUBLE, day_code]]) AS feature_value
FROM (SELECT *, dense_rank() OVER (ORDER BY dayname(min_time))::DOUBLE AS day_code FROM ({TRIP_TABLE}))
"""

FEATURE_PROFILE = f"""
SELECT feature, count(trip_id) - count(x) AS n_null, count(*) FILTER (x = 0) AS n_zero, count(used) AS n_used,
       min(used) AS min_value, max(used) AS max_value, avg(used) AS mean_value, median(used) AS median_value
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN (SELECT *, nullif(x, 0) AS used FROM (SELECT trip_id, {_UNPIVOTED_FEATURES} FROM ({RATED_TRIPS})))
USING (feature)
GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT row_id, unnest({[*FEATURES, "aggressiveness_score"]}) AS name,
           unnest([{_FEATURE_LIST}, aggressiveness_score]) AS x
    FROM (SELECT *, row_number() OVER () AS row_id FROM ({STRATIFIED_ROWS}) UNION ALL BY NAME SELECT 0 AS row_id)
)
SELECT a.name AS name_a, b.name AS name_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS pearson_r
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY a.name, b.name
"""

FEATURE_DRIFT = f"""
WITH cells AS MATERIALIZED (
    SELECT is_base, feature, round(nullif(x, 0), 6) AS x
    FROM (SELECT true AS is_base, {_UNPIVOTED_FEATURES} FROM ({RATED_TRIPS})
          UNION ALL SELECT false, {_UNPIVOTED_FEATURES} FROM ({add_rates_sql(REQUEST_RECORDS)}))
), deciles AS (
    SELECT feature, [xs[(i * len(xs) + 9) // 10] FOR i IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE is_base AND x IS NOT NULL GROUP BY feature)
), binned AS (
    SELECT is_base, feature, if(x IS NULL, 10, coalesce(len([cut FOR cut IN cuts IF cut < x]), 0)) AS bin
    FROM cells LEFT JOIN deciles USING (feature)
), counted AS (
    SELECT feature, count(*) FILTER (is_base) AS in_base, count(*) FILTER (NOT is_base) AS in_new
    FROM (SELECT * FROM (SELECT unnest({list(FEATURES)}) AS feature), (SELECT unnest(range(11)) AS bin))
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin
), shares AS (
    SELECT *, (in_base + 0.5) / (sum(in_base) OVER w + 5.5) AS p, (in_new + 0.5) / (sum(in_new) OVER w + 5.5) AS q
    FROM counted
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, sum(in_base)::BIGINT AS n_base, sum(in_new)::BIGINT AS n_new,
       sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY feature
"""
