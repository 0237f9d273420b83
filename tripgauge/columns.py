"""Column names shared by the jobs."""

TRIP_KEYS = ("vehicle_id", "trip_id")
SAMPLE_KEYS = (*TRIP_KEYS, "datetime")
ENGINE_READINGS = ("engine_coolant_temp", "eng_load", "fuel_level", "iat", "rpm")

# Per-trip event metrics. Column names match the data loggers' export.
BRAKES_10 = "ft_sum_hard_brakes_10_flg_val"
BRAKES_3 = "ft_sum_hard_brakes_3_flg_val"
BRAKE_COUNTS = (BRAKES_10, BRAKES_3)
EVENT_COUNTS = (
    *BRAKE_COUNTS,
    "ft_cnt_vehicle_deaccel_val",
    "ft_sum_time_deaccel_val",
    "ft_cnt_vehicle_accel_val",
    "ft_sum_hard_accel_10_flg_val",
    "ft_sum_hard_accel_3_flg_val",
    "ft_sum_time_accel_val",
)

TRIP_TIMES = ("min_time", "max_time")
SENSOR_FEATURES = (
    "max_velocity",
    "avg_velocity",
    "max_coolant_temp",
    "max_eng_load",
    "max_fuel_level",
    "min_fuel_level",
    "max_iat",
    "min_iat",
    "max_rpm",
)
SUMMARY_COLUMNS = (*TRIP_KEYS, *TRIP_TIMES, *SENSOR_FEATURES)
TRIP_TABLE_COLUMNS = (*SUMMARY_COLUMNS, *BRAKE_COUNTS)

# Model input features. As a feature, the brake column holds brakes per hour rather than the raw count.
FEATURES = (*SENSOR_FEATURES, BRAKES_10)

RATES = ("rate_10", "rate_3")
BUCKETS = ("perc_hard_brakes_10", "perc_hard_brakes_3")
SCORE = "aggressiveness_score"

RECORD_KEYS = ("request_id", "record_no")
