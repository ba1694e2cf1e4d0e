"""Key columns, constants and feature configuration shared by all jobs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

# A series is one control area in one split. Each series is processed independently.
AREA_KEY = ("area_id",)
SERIES_KEY = (*AREA_KEY, "split")
SLOT_KEY = (*SERIES_KEY, "ts")
METER_KEY = (*SERIES_KEY, "meter_id")

LABEL = "imbalance"
TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering settings. A model must be scored with the same config it was trained with.

    Attributes:
        zone: Time zone for dates, weekdays and times of day.
        slot_minutes: Slot duration. Slots are floored in UTC and identified by their start time.
        head_minutes: Offset of the prediction time from the slot start. The head window spans this
            interval, inclusive of both ends.
        nominal_hz: Frequency of a balanced grid.
        deadband_hz: Deviations up to this magnitude are treated as zero.
        quantile_percents: Percentiles of the head window's frequency deviation to use as features.
        first_lag: Row offset from a slot to the latest measures published by its prediction time.
        n_lags: Number of lags per real-time column.
        mean_offset: Added to a seasonal mean before dividing by it.
        holidays: Dates treated as weekend days. They do not recur annually.
    """

    zone: str = "Europe/Zurich"
    slot_minutes: int = 15
    head_minutes: int = 5
    nominal_hz: float = 50.0
    deadband_hz: float = 0.02
    quantile_percents: tuple[int, ...] = (80, 20)
    first_lag: int = 2
    n_lags: int = 4
    mean_offset: float = 0.1
    holidays: tuple[str, ...] = ("2022-10-03", "2022-12-25", "2022-12-26", "2023-01-01")

    def __post_init__(self) -> None:
        if self.slot_minutes < 1 or 60 % self.slot_minutes:
            raise ValueError("slot_minutes must divide an hour")
        if not 0 <= self.head_minutes < self.slot_minutes:
            raise ValueError("head_minutes must lie within a slot")
        if self.first_lag < 1 or self.n_lags < 1:
            raise ValueError("first_lag and n_lags must be at least 1")

    @property
    def lags(self) -> range:
        """Row offsets of the lags, most recent first."""
        return range(self.first_lag, self.first_lag + self.n_lags)

    def as_json(self) -> str:
        """Serialize the config to JSON, for storing alongside the outputs built with it."""
        return json.dumps(asdict(self))


DEFAULT_FEATURE_CONFIG = FeatureConfig()
