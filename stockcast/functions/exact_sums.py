"""Exact sums of doubles that support retracting any term without residual error.

A floating-point running total cannot do this: a huge outlier, such as a barcode entered as a
quantity, destroys its precision, and retracting an infinite term leaves it permanently NaN. Here
each term is split into integer digits in base 2**27, and the digits at each place are summed
without carrying. This is exact and order-independent for up to 2**36 terms. Two sentinel places
count the positive and negative infinite terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS_SCHEMA = "array<struct<place: int, digit: bigint>>"

_BITS_PER_DIGIT = 27
# Three digits cover a double's 53-bit significand, regardless of its alignment in the first digit.
_DIGITS_PER_TERM = 3
# Any lower place value would underflow a double.
_LOWEST_FIRST_PLACE = -38
_PLUS_INFINITY, _MINUS_INFINITY = 100, 101


def to_digits(value: Column, sign: Column) -> Column:
    """Encode ``value`` as digits that add it to a sum, or retract it if ``sign`` is -1.

    Null has no digits. NaN counts as both infinities, so the sum is NaN until it is retracted.
    """

    def make_entry(place: Column | int, digit: Column) -> Column:
        return F.struct(F.lit(place), digit.cast("bigint") * sign)

    first_place = F.greatest(
        F.floor(F.log2(F.abs(value)) / _BITS_PER_DIGIT), F.lit(_LOWEST_FIRST_PLACE)
    )
    scaled = value / _place_value(first_place)
    finite_entries = [make_entry(first_place, scaled)]
    for offset in range(1, _DIGITS_PER_TERM):
        scaled = scaled % 1 * 2**_BITS_PER_DIGIT
        finite_entries.append(make_entry(first_place - offset, scaled))
    inf_entries = [
        make_entry(_PLUS_INFINITY, value > 0),
        make_entry(_MINUS_INFINITY, -value > 0),
    ]
    is_finite = F.abs(value) < float("inf")
    digits, inf_counts = (
        F.array(*entries).cast(DIGITS_SCHEMA)
        for entries in (finite_entries, inf_entries)
    )
    return F.when(is_finite, digits).when(~is_finite, inf_counts)


def sum_digits_by_key(
    df: DataFrame, keys: Sequence[str], digits_col: str, *count_cols: str
) -> DataFrame:
    """Group by ``keys``, summing ``digits_col`` by place and ``count_cols`` as plain integers.

    Each sum lists only its nonzero digits, highest place first, so it has at most 80 entries.
    """
    exploded = df.select(
        *keys, *count_cols, F.posexplode_outer(digits_col).alias("position", "entry")
    )
    is_first = F.coalesce("position", F.lit(0)) == 0
    by_place = exploded.filter(is_first | (F.col("entry.digit") != 0)).groupBy(
        *keys, "entry.place"
    )
    sums = by_place.agg(
        F.sum("entry.digit").alias("digit"),
        *(F.sum(F.when(is_first, F.col(name))).alias(name) for name in count_cols),
    )
    entries = F.collect_list(F.when(F.col("digit") != 0, F.struct("place", "digit")))
    return sums.groupBy(*keys).agg(
        F.sort_array(entries, asc=False).alias(digits_col),
        *(F.sum(c).alias(c) for c in count_cols),
    )


def from_digits(digits: Column) -> Column:
    """Decode a result of ``sum_digits_by_key`` into a double."""

    def add_entry(acc: Column, entry: Column) -> Column:
        term = entry["digit"] * _place_value(entry["place"])
        return F.when(entry["place"] == _MINUS_INFINITY, acc - term).otherwise(
            acc + term
        )

    return F.aggregate(digits, F.lit(0.0), add_entry)


def _place_value(place: Column) -> Column:
    return F.pow(F.lit(2.0), place * _BITS_PER_DIGIT)
