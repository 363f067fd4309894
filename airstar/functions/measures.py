"""Constants and column functions for feed measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# The feed's air quality index (AQI) levels, ordered from best to worst.
AQI_LEVELS = (1, 2, 3, 4, 5)
POOR_AQI_LEVELS = (4, 5)
WORST_AQI = 5

ZERO_CELSIUS_IN_KELVIN = 273.15


def null_if_negative(column_name: str) -> Column:
    """Replace negative concentrations with null. The feed uses -9999 as a sentinel for "not measured"."""
    return when(col(column_name) >= 0, col(column_name))


def has_variation(value: Column | str) -> Column:
    """Return whether the values in a group differ. Exact, unlike comparing a floating-point variance with zero."""
    return F.min(value) < F.max(value)
