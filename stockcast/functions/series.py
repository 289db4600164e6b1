"""Column expressions for a weekly series stored as an array, oldest week first."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.numbers import zero_if_negligible

Step = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark recomputes an expression inside an array lambda for every element; this avoids that.
    """
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(values: Column) -> Column:
    """Return the sum of squares of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def take_last(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or all elements if there are fewer."""
    return F.slice(values, F.greatest(F.size(values) - (count - 1), F.lit(1)), count)


def drop_last(values: Column, count: int) -> Column:
    """Drop the last ``count`` elements."""
    return F.slice(values, 1, F.greatest(F.size(values) - count, F.lit(0)))


def drop_first(values: Column, count: Column | int) -> Column:
    """Drop the first ``count`` elements."""
    return F.slice(values, count + 1, F.array_size(values))


def running_totals(values: Column) -> Column:
    """Return the cumulative sums, with a leading 0."""
    return _scan(values, F.lit(0.0), lambda acc, x: acc + x)


def tail_mean(values: Column, weeks: int) -> Column:
    """Return the mean of the last ``weeks`` elements."""
    return array_mean(take_last(values, weeks))


def moving_averages(values: Column, weeks: int) -> Column:
    """Return the trailing moving average at each position, over up to ``weeks`` elements."""

    def trailing_mean(_: Column, index: Column) -> Column:
        count = F.least(index + 1, F.lit(weeks))
        return array_sum(F.slice(values, index + 2 - count, count)) / count

    return F.transform(values, trailing_mean)


def smoothed_level(values: Column, weight: float) -> Column:
    """Return the final exponentially smoothed level, initialised from the first element."""
    return F.aggregate(values, values[0], _smoothing_step(weight))


def smoothed_levels(values: Column, weight: float) -> Column:
    """Return the exponentially smoothed level after each element."""
    return _scan(drop_first(values, 1), values[0], _smoothing_step(weight))


def one_step_errors(values: Column, levels: Column, warmup: int) -> Column:
    """Return each element minus the previous level, skipping the first ``warmup`` elements."""
    prev_levels = F.slice(levels, warmup, F.size(values) - warmup)
    return F.zip_with(
        drop_first(values, warmup), prev_levels, lambda value, level: value - level
    )


def mean_squared_error(predicted: Column, actual: Column) -> Column:
    """Return the mean squared error between two arrays of equal length."""
    return _mean_loss(predicted, actual, lambda y_hat, y: (y_hat - y) * (y_hat - y))


def mean_absolute_error(predicted: Column, actual: Column) -> Column:
    """Return the mean absolute error between two arrays of equal length."""
    return _mean_loss(predicted, actual, lambda y_hat, y: F.abs(y_hat - y))


def _mean_loss(predicted: Column, actual: Column, loss: Step) -> Column:
    return F.aggregate(
        F.zip_with(predicted, actual, loss),
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total_loss: zero_if_negligible(total_loss / F.size(actual)),
    )


def _scan(values: Column, initial: Column, step: Step) -> Column:
    """Fold an array, returning ``initial`` followed by the state after each element."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda states, value: F.array_append(
            states, step(F.element_at(states, -1), value)
        ),
    )


def _smoothing_step(weight: float) -> Step:
    # The error-correction form avoids floating-point drift on a constant series.
    return lambda level, value: level + weight * (value - level)
