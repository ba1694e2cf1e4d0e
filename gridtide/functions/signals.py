"""Row-wise cleaning and scaling of measurements."""

from __future__ import annotations

from gridtide.functions.literals import double
from gridtide.recipe import DEFAULT_FEATURE_CONFIG, FeatureConfig


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def nominal_deviation(
    frequency_hz: str, nominal_hz: float = DEFAULT_FEATURE_CONFIG.nominal_hz
) -> str:
    """Return the signed deviation from the nominal frequency."""
    return f"({frequency_hz} - {double(nominal_hz)})"


def deadband(deviation: str, width: float = DEFAULT_FEATURE_CONFIG.deadband_hz) -> str:
    """Zero out deviations with a magnitude of at most ``width``. Larger deviations and nulls are unchanged."""
    return f"IF(abs({deviation}) <= {double(width)}, 0D, {deviation})"


def frequency_deviation(
    frequency_hz: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> str:
    """Return the deadbanded deviation. Double-precision rounding puts 50.02 and 49.98 just outside the deadband."""
    return deadband(
        nominal_deviation(frequency_hz, recipe.nominal_hz), recipe.deadband_hz
    )


def scale_by_mean(
    value: str, mean: str, offset: float = DEFAULT_FEATURE_CONFIG.mean_offset
) -> str:
    """Return ``value / (mean + offset)``, or null if the divisor is zero or null."""
    return f"try_divide({value}, {mean} + {double(offset)})"
