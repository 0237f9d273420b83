"""DuckDB reference queries that the tests compare against the output of :mod:`tripgauge.plans.trips`."""

from tripgauge.columns import BRAKES_3, BRAKES_10, EVENT_COUNTS

PAIRED_SAMPLES = """
SELECT vehicle_id, trip_id, datetime, velocity, engine_coolant_temp, eng_load, fuel_level, iat, rpm
FROM trip JOIN drive USING (vehicle_id, trip_id, datetime)
"""

TRIP_SUMMARIES = f"""
SELECT vehicle_id, trip_id, count(*) AS n_samples, min(datetime) AS min_time, max(datetime) AS max_time,
       max(velocity) AS max_velocity, avg(velocity) AS avg_velocity, max(engine_coolant_temp) AS max_coolant_temp,
       max(eng_load) AS max_eng_load, max(fuel_level) AS max_fuel_level, min(fuel_level) AS min_fuel_level,
       max(iat) AS max_iat, min(iat) AS min_iat, max(rpm) AS max_rpm, coalesce(max(velocity) > 0, false) AS moving
FROM ({PAIRED_SAMPLES})
GROUP BY vehicle_id, trip_id
"""

TRIP_TABLE = f"""
SELECT s.* EXCLUDE (n_samples, moving), {BRAKES_10}, {BRAKES_3}
FROM ({TRIP_SUMMARIES}) s JOIN accel USING (trip_id)
WHERE moving
"""

FIRST_VEHICLE_TRIPS = f"SELECT * FROM ({TRIP_TABLE}) WHERE vehicle_id = (SELECT min(vehicle_id) FROM trip)"

DURATION = "(epoch_us(max_time) - epoch_us(min_time)) / 3600000000::DOUBLE"

EVENT_RATES = f"""
SELECT vehicle_id, trip_id, {DURATION} AS duration,
       {", ".join(f"{name} / nullif(duration, 0) AS {name}" for name in EVENT_COUNTS)}
FROM ({TRIP_SUMMARIES}) JOIN accel USING (trip_id)
WHERE moving
"""

NEAREST_PAIRS_WITHIN = """
SELECT s.vehicle_id, s.trip_id, s.datetime, velocity, e.datetime AS engine_time,
       engine_coolant_temp, eng_load, fuel_level, iat, rpm
FROM (SELECT *, row_number() OVER () AS row_id FROM trip) s
LEFT JOIN drive e
  ON s.vehicle_id = e.vehicle_id AND s.trip_id = e.trip_id
 AND abs(epoch_us(s.datetime) - epoch_us(e.datetime)) <= {seconds} * 1000000
WHERE s.vehicle_id IS NOT NULL AND s.trip_id IS NOT NULL AND s.datetime IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id
    ORDER BY abs(epoch_us(s.datetime) - epoch_us(e.datetime)), e.datetime, e.received_at DESC NULLS LAST,
             engine_coolant_temp DESC NULLS LAST, eng_load DESC NULLS LAST, fuel_level DESC NULLS LAST,
             iat DESC NULLS LAST, rpm DESC NULLS LAST)
"""

NEAREST_PAIRS = NEAREST_PAIRS_WITHIN.format(seconds=2)

_SPEED_STEPS = """
WITH samples AS (
    SELECT vehicle_id, trip_id, datetime, max(velocity) AS velocity
    FROM trip
    WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND datetime IS NOT NULL AND velocity >= 0
    GROUP BY ALL
), steps AS (
    SELECT *, (epoch_us(datetime) - lag(epoch_us(datetime)) OVER w) / 1e6 AS secs, lag(velocity) OVER w AS earlier
    FROM samples
    WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY datetime)
), changes AS (
    SELECT *, CASE WHEN secs <= 120 THEN (velocity - earlier) / secs ELSE 0 END AS change FROM steps
)
SELECT *, lag(change, 1, 0) OVER (PARTITION BY vehicle_id, trip_id ORDER BY datetime) AS previous FROM changes
"""

DERIVED_COUNTS = f"""
SELECT vehicle_id, trip_id,
       count_if(change <= -10)::DOUBLE AS {BRAKES_10},
       count_if(change <= -3)::DOUBLE AS {BRAKES_3},
       count_if(change < 0 AND previous >= 0)::DOUBLE AS ft_cnt_vehicle_deaccel_val,
       coalesce(sum(secs) FILTER (change < 0), 0) AS ft_sum_time_deaccel_val,
       count_if(change > 0 AND previous <= 0)::DOUBLE AS ft_cnt_vehicle_accel_val,
       count_if(change >= 10)::DOUBLE AS ft_sum_hard_accel_10_flg_val,
       count_if(change >= 3)::DOUBLE AS ft_sum_hard_accel_3_flg_val,
       coalesce(sum(secs) FILTER (change > 0), 0) AS ft_sum_time_accel_val
FROM ({_SPEED_STEPS})
GROUP BY vehicle_id, trip_id
"""

TRIP_DISTANCES = f"""
SELECT vehicle_id, trip_id,
       coalesce(sum(secs / 3600) FILTER (secs <= 120), 0) AS covered_hours,
       coalesce(sum((velocity + earlier) / 2 * secs / 3600) FILTER (secs <= 120), 0) AS distance_km,
       distance_km / nullif(covered_hours, 0) AS weighted_velocity,
       avg(velocity) AS plain_velocity
FROM ({_SPEED_STEPS})
GROUP BY vehicle_id, trip_id
"""

OVERLAPPING_TRIPS = """
WITH spans AS (
    SELECT vehicle_id, trip_id, min(datetime) AS start_time, max(datetime) AS end_time FROM trip
    WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND datetime::DATE <> '2000-01-01'
    GROUP BY ALL
), common AS (
    SELECT vehicle_id, own.trip_id, epoch_us(greatest(own.start_time, other.start_time)) AS since,
           epoch_us(least(own.end_time, other.end_time)) AS till
    FROM spans own JOIN spans other USING (vehicle_id)
    WHERE own.trip_id <> other.trip_id AND since < till
), covered AS (
    SELECT *, max(till) OVER (
        PARTITION BY vehicle_id, trip_id ORDER BY since, till ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM common
)
SELECT spans.*, count(since) AS n_overlapping,
       sum(greatest(till - greatest(since, reached), 0))::DOUBLE / 1000000 AS shared_seconds
FROM spans LEFT JOIN covered USING (vehicle_id, trip_id)
GROUP BY ALL
"""
