"""Week arithmetic. A week runs from Monday to Sunday and is identified by its Monday."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(moment.cast("date"), "week")


def legacy_week_start(moment: Column) -> Column:
    """Return the Monday derived from the calendar year and the ISO week number.

    Around New Year the calendar year and ISO year can differ, so 2024-12-30 maps to 2024-01-01.
    The first published reports were keyed this way.
    """
    day = moment.cast("date")
    first_iso_week = week_start(F.make_date(F.year(day), F.lit(1), F.lit(4)))
    return add_weeks(first_iso_week, F.weekofyear(day) - 1)


def add_weeks(day: Column | str, weeks: Column | int) -> Column:
    """Shift a date by whole weeks."""
    return F.date_add(day, weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks between two Mondays."""
    return (F.datediff(end, start) / 7).cast("int")


def count_recent_weeks(weeks_ago: str, lookback: int) -> Column:
    """Return an aggregate counting distinct ``weeks_ago`` values from 0 to ``lookback`` inclusive.

    Uses a bitmap with one bit per week, avoiding both deduplication and a distinct count's shuffle.
    """
    bit_counts = [
        f"bit_count(bit_or(IF({weeks_ago} BETWEEN {start} AND {min(start + 63, lookback)}, "
        f"shiftleft(1L, {weeks_ago} - {start}), 0L)))"
        for start in range(0, lookback + 1, 64)
    ]
    return F.expr(f"bigint({' + '.join(bit_counts)})")


def week_calendar(start: Column, end: Column) -> Column:
    """Return an array of all Mondays from ``start`` to ``end`` inclusive."""
    offsets = F.sequence(F.lit(0), weeks_between(start, end))
    return F.transform(offsets, lambda offset: add_weeks(start, offset))
