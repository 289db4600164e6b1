"""Totals, rounding and clamping of quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Errors below this magnitude are floating-point noise.
EPSILON = 1e-9
# Above this limit, a double cannot represent every integer exactly.
MAX_WHOLE_UNITS = 2**53


def total(quantity: Column | str) -> Column:
    """Sum a quantity, returning 0 instead of null when all values are null."""
    return F.coalesce(F.sum(quantity), F.lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places with ties to even, e.g. 0.25 rounds to 0.2."""
    scale = 10.0**decimals
    # Small negative values round to -0.0; adding zero normalises that to 0.0.
    return F.rint(value * scale) / scale + 0.0


def round_up_to(quantity: Column, multiple: Column) -> Column:
    """Round ``quantity`` up to the nearest multiple of the pack size ``multiple``."""
    # Allow for floating-point error: 2.1 / 0.3 is slightly above 7 but must not round up to 8.
    return F.ceil(quantity / multiple * (1 - 1e-14)) * multiple


def clamp_non_negative(value: Column) -> Column:
    """Replace negative values and NaN with 0."""
    return F.greatest(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def published_quantity(prediction: Column) -> Column:
    """Round a raw prediction to one decimal and clamp it at zero for publishing to planners."""
    return clamp_non_negative(round_half_even(prediction, 1))


def zero_if_negligible(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
