"""Column names and types of locomotive telemetry.

The raw logger export declares 39 columns. Everything else found in an export
is an undeclared channel whose storage type is chosen by profiling the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 declared raw columns, in their declared order, with their storage types.
DECLARED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("latitude", T.FloatType()),
    ("longitude", T.FloatType()),
    ("altitude", T.FloatType()),
    ("gpsspeed", T.FloatType()),
    ("devicetime", T.TimestampNTZType()),
    ("locoid", T.IntegerType()),
    ("faultnum", T.ShortType()),
    ("xtempmotor1_1", T.FloatType()),
    ("xtempmotor1_2", T.FloatType()),
    ("xtempmotor2_1", T.FloatType()),
    ("xtempmotor2_2", T.FloatType()),
    ("xtempmotor3_1", T.FloatType()),
    ("xtempmotor3_2", T.FloatType()),
    ("xatmp1oeltr_1", T.FloatType()),
    ("xatmp1oeltr_2", T.FloatType()),
    ("xatmp2oeltr_1", T.FloatType()),
    ("xatmp2oeltr_2", T.FloatType()),
    ("xatmp1oelsr_1", T.FloatType()),
    ("xatmp1oelsr_2", T.FloatType()),
    ("xatmp2oelsr_1", T.FloatType()),
    ("xatmp2oelsr_2", T.FloatType()),
    ("xuprim_1", T.FloatType()),
    ("xiprim_1", T.FloatType()),
    ("xaibur", T.FloatType()),
    ("xadrucktr_1", T.FloatType()),
    ("xadrucktr_2", T.FloatType()),
    ("xadrucksr_1", T.FloatType()),
    ("xadrucksr_2", T.FloatType()),
    ("xprautobkln", T.FloatType()),
    ("xpressurecv_1", T.FloatType()),
    ("xpressurecv_2", T.FloatType()),
    ("xenergkwh_plus", T.FloatType()),
    ("xenergkwh_minus", T.FloatType()),
    ("odometerK", T.FloatType()),
    ("odometerM", T.FloatType()),
    ("odometerG", T.FloatType()),
    ("xu_battery", T.FloatType()),
    ("xspeedloco", T.FloatType()),
    ("xte_be_loco", T.FloatType()),
]

DECLARED_NAMES: list[str] = [name for name, _ in DECLARED_COLUMNS]
DECLARED_TYPES: dict[str, T.DataType] = dict(DECLARED_COLUMNS)
FLOAT_COLUMNS: list[str] = [n for n, t in DECLARED_COLUMNS if isinstance(t, T.FloatType)]

KEY = "locoid"
TIME = "devicetime"
BUCKET_TIME = "ts"

# Columns of the stored feature table, in order, with their types.
FEATURE_COLUMNS: list[tuple[str, str]] = [
    ("locoid", "int"), ("ts", "timestamp_ntz"),
    ("avg_speed", "double"), ("max_speed", "double"), ("avg_speed_loco", "double"),
    ("max_speed_loco", "double"), ("pct_moving", "double"), ("avg_lat", "double"),
    ("avg_lon", "double"), ("gps_availability", "double"),
    ("temp_motor1_1_mean", "double"), ("temp_motor1_1_max", "double"),
    ("temp_motor1_1_std", "double"), ("temp_motor1_2_mean", "double"),
    ("temp_motor1_2_max", "double"), ("temp_motor2_1_mean", "double"),
    ("temp_motor2_1_max", "double"), ("temp_motor2_2_mean", "double"),
    ("temp_motor2_2_max", "double"), ("temp_motor3_1_mean", "double"),
    ("temp_motor3_1_max", "double"), ("temp_motor3_2_mean", "double"),
    ("temp_motor3_2_max", "double"),
    ("temp_trans1_1_mean", "double"), ("temp_trans1_1_max", "double"),
    ("temp_trans1_2_mean", "double"), ("temp_trans1_2_max", "double"),
    ("temp_trans2_1_mean", "double"), ("temp_trans2_1_max", "double"),
    ("temp_trans2_2_mean", "double"), ("temp_trans2_2_max", "double"),
    ("current_u_mean", "double"), ("current_u_max", "double"), ("current_u_std", "double"),
    ("current_i_mean", "double"), ("current_i_max", "double"),
    ("current_bur_mean", "double"), ("current_bur_max", "double"),
    ("pressure_tr1_mean", "double"), ("pressure_tr1_min", "double"),
    ("pressure_tr1_std", "double"), ("pressure_tr2_mean", "double"),
    ("pressure_tr2_min", "double"), ("pressure_sr1_mean", "double"),
    ("pressure_sr2_mean", "double"), ("pressure_brake_mean", "double"),
    ("pressure_cv1_mean", "double"), ("pressure_cv2_mean", "double"),
    ("energy_consumption", "double"), ("distance_km", "double"),
    ("battery_volt_mean", "double"), ("battery_volt_min", "double"),
    ("temp_be_loco_mean", "double"),
    ("fault_count", "bigint"), ("max_faultnum", "smallint"), ("sample_count", "bigint"),
    ("energy_efficiency", "double"), ("temp_motor1_1_rate", "double"),
]
FEATURE_NAMES: list[str] = [n for n, _ in FEATURE_COLUMNS]

# Columns the detection layers add to the feature table, in order.
SCORE_COLUMNS: list[tuple[str, str]] = [
    ("anomaly_rule", "int"), ("anomaly_mad", "int"), ("anomaly_ml", "int"),
    ("anomaly_types", "string"), ("speed_change", "double"),
    ("anomaly_score", "int"), ("is_anomaly", "int"),
]
SCORED_NAMES: list[str] = FEATURE_NAMES + [n for n, _ in SCORE_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"locoid int, ts timestamp_ntz"``."""
    return ", ".join(f"{n} {t}" for n, t in columns)
