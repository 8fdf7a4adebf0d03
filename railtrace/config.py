"""Default parameters of the telemetry pipeline.

Every operator takes its thresholds as arguments; these dataclasses hold the
defaults a fleet team starts from. They are frozen so a configuration can be
shared between jobs without being changed under them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rule:
    """One operating rule: ``column <op> limit`` fires, strictly; NULL never fires."""

    name: str
    column: str
    op: str  # ">" or "<"
    limit: float
    absolute: bool = False


# The six operating rules, in the order their labels are listed.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("HIGH_TEMP", "temp_motor1_1_max", ">", 120.0),
    Rule("TEMP_SPIKE", "temp_motor1_1_rate", ">", 5.0, absolute=True),
    Rule("CURRENT_UNSTABLE", "current_u_std", ">", 50.0),
    Rule("LOW_BATTERY", "battery_volt_min", "<", 90.0),
    Rule("SPEED_JUMP", "speed_change", ">", 20.0),
    Rule("LOW_PRESSURE", "pressure_tr1_min", "<", 4.0),
)

# Robust-outlier (median absolute deviation) features, in label order.
MAD_FEATURES: tuple[str, ...] = ("temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean")

# Isolation-forest input features, in order.
FOREST_FEATURES: tuple[str, ...] = (
    "temp_motor1_1_mean",
    "temp_motor1_1_max",
    "temp_motor1_1_std",
    "current_u_mean",
    "current_u_std",
    "pressure_tr1_mean",
    "pressure_tr1_std",
    "energy_consumption",
    "avg_speed",
    "battery_volt_mean",
)


@dataclass(frozen=True)
class FeatureConfig:
    bucket: str = "1 minute"
    moving_speed_kmh: float = 5.0
    min_distance_km: float = 0.1


@dataclass(frozen=True)
class MadConfig:
    features: tuple[str, ...] = MAD_FEATURES
    threshold: float = 3.5
    scale: float = 1.4826
    min_values: int = 10  # a feature is evaluated with strictly more values


@dataclass(frozen=True)
class ForestConfig:
    features: tuple[str, ...] = FOREST_FEATURES
    moving_share: float = 0.5  # a bucket is moving with pct_moving strictly above
    min_moving_buckets: int = 50  # a locomotive is eligible with strictly more
    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class ScoreConfig:
    rule_weight: int = 3
    mad_weight: int = 2
    ml_weight: int = 1
    cutoff: int = 2

    @property
    def highest(self) -> int:
        return self.rule_weight + self.mad_weight + self.ml_weight


@dataclass(frozen=True)
class DetectionConfig:
    rules: tuple[Rule, ...] = DEFAULT_RULES
    mad: MadConfig = field(default_factory=MadConfig)
    forest: ForestConfig = field(default_factory=ForestConfig)
    score: ScoreConfig = field(default_factory=ScoreConfig)


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_DETECTION = DetectionConfig()
