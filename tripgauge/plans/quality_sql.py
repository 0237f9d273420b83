"""DuckDB reference queries for the exact jobs in :mod:`tripgauge.plans.quality`, used in tests to verify their output."""

from tripgauge.columns import BRAKES_3, BRAKES_10
from tripgauge.plans.trips_sql import NEAREST_PAIRS_WITHIN, TRIP_SUMMARIES, TRIP_TABLE
from tripgauge.sources.schemas import SCHEMAS

COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct
        FROM {source}"""
    for source in ("trip", "drive", "accel")
    for column in SCHEMAS[source].names
)

VERDICT_COUNTS = """
WITH samples AS (
    SELECT 'trip' AS source_name, vehicle_id, trip_id, datetime, velocity < 0 AS outside FROM trip
    UNION ALL
    SELECT 'drive', vehicle_id, trip_id, datetime,
           rpm < 0 OR eng_load NOT BETWEEN 0 AND 100 OR fuel_level NOT BETWEEN 0 AND 100
    FROM drive
), faults AS (
    SELECT *, CASE WHEN vehicle_id IS NULL OR trip_id IS NULL OR datetime IS NULL THEN 'null_key'
                   WHEN outside THEN 'out_of_range' END AS fault
    FROM samples
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_name, vehicle_id, trip_id, datetime, fault) AS copy_no FROM faults
)
SELECT source_name, vehicle_id, coalesce(fault, if(copy_no = 1, 'clean', 'repeat')) AS verdict, count(*) AS n_rows
FROM numbered
GROUP BY ALL
"""

TRIP_OUTCOMES = f"""
WITH seen AS (
    SELECT vehicle_id, trip_id, bool_or(is_speed) AS has_speed, bool_or(NOT is_speed) AS has_engine
    FROM (SELECT vehicle_id, trip_id, true AS is_speed FROM trip UNION ALL SELECT vehicle_id, trip_id, false FROM drive)
    WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT vehicle_id, trip_id,
       CASE WHEN NOT has_speed THEN 'no_speed_rows' WHEN NOT has_engine THEN 'no_engine_rows'
            WHEN moving IS NULL THEN 'no_common_time' WHEN NOT moving THEN 'not_moving'
            WHEN n IS NULL THEN 'no_counts' ELSE 'kept' END AS outcome,
       coalesce(n, 0) AS n_table_rows
FROM seen
LEFT JOIN ({TRIP_SUMMARIES}) USING (vehicle_id, trip_id)
LEFT JOIN (SELECT vehicle_id, trip_id, count(*) AS n FROM ({TRIP_TABLE}) GROUP BY ALL) USING (vehicle_id, trip_id)
"""

PAIRING_COVERAGE = """
WITH found AS (
    SELECT vehicle_id, 'speed' AS kind FROM trip
    UNION ALL SELECT vehicle_id, 'engine' FROM drive
    UNION ALL SELECT vehicle_id, 'lone speed' FROM trip ANTI JOIN drive USING (vehicle_id, trip_id, datetime)
    UNION ALL SELECT vehicle_id, 'lone engine' FROM drive ANTI JOIN trip USING (vehicle_id, trip_id, datetime)
    UNION ALL SELECT vehicle_id, 'pair' FROM trip JOIN drive USING (vehicle_id, trip_id, datetime)
)
SELECT vehicle_id,
       count(*) FILTER (kind = 'speed') AS n_speed_rows,
       count(*) FILTER (kind = 'engine') AS n_engine_rows,
       count(*) FILTER (kind = 'lone speed') AS n_speed_unmatched,
       count(*) FILTER (kind = 'lone engine') AS n_engine_unmatched,
       count(*) FILTER (kind = 'pair') AS n_pairs
FROM found
GROUP BY vehicle_id
"""

COUNT_CONFLICTS = f"""
SELECT * FROM (
    SELECT trip_id, count(*) AS n_count_rows, count(DISTINCT [{BRAKES_10}, {BRAKES_3}]) AS n_versions,
           (SELECT count(DISTINCT vehicle_id) FROM trip WHERE trip.trip_id = accel.trip_id) AS n_vehicles
    FROM accel
    WHERE trip_id IS NOT NULL
    GROUP BY trip_id
)
WHERE n_count_rows > 1 OR n_vehicles <> 1
"""

SENSOR_FAULTS = """
WITH readings AS (
    SELECT vehicle_id, trip_id, 'velocity' AS sensor, velocity AS x, velocity IN (-1, 255) AS is_code FROM trip
    UNION ALL SELECT vehicle_id, trip_id, 'engine_coolant_temp', engine_coolant_temp AS x, x = -40 FROM drive
    UNION ALL SELECT vehicle_id, trip_id, 'eng_load', eng_load, eng_load = 255 FROM drive
    UNION ALL SELECT vehicle_id, trip_id, 'fuel_level', fuel_level, fuel_level = 102.4 FROM drive
    UNION ALL SELECT vehicle_id, trip_id, 'iat', iat, false FROM drive
    UNION ALL SELECT vehicle_id, trip_id, 'rpm', rpm, rpm = 16383.75 FROM drive
)
SELECT vehicle_id, sensor, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT trip_id) FILTER (is_code) AS n_faulty_trips,
       n_trips - count(DISTINCT trip_id) FILTER (x <> 0) AS n_silent_trips
FROM readings
WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL
GROUP BY vehicle_id, sensor
"""

CLOCK_OFFSETS = f"""
SELECT vehicle_id, trip_id, count(engine_time) AS n_near, count(*) FILTER (engine_time = datetime) AS n_exact,
       avg(epoch_us(engine_time) - epoch_us(datetime)) / 1e6 AS mean_offset_seconds
FROM ({NEAREST_PAIRS_WITHIN.format(seconds=5)})
GROUP BY vehicle_id, trip_id
HAVING 2 * n_exact < n_near
"""
