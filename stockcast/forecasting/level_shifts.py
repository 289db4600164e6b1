"""Change point detection for demand levels using optimal partitioning (Jackson et al., 2005)."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.forecasting.batches import fit_per_series
from stockcast.functions.numbers import EPSILON, zero_if_negligible
from stockcast.functions.series import array_mean
from stockcast.functions.weeks import add_weeks
from stockcast.operators.panel import require_history, align_series_start
from stockcast.settings import DEFAULTS, Settings


def detect_level_shifts(
    series: DataFrame,
    min_weeks: int = 4,
    caution: float = 3.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split each series into constant-mean segments of at least ``min_weeks`` weeks.

    The segmentation minimizes squared error plus a per-segment penalty of
    ``caution * log(series length) * noise variance``. The noise variance is estimated as half the
    mean squared week-over-week difference. Ties are broken by the longest last segment, then the
    longest preceding one, and so on. A series with no noise or with an infinite value is returned
    as a single segment.
    """
    start = F.col("start")
    end = F.coalesce(F.get("starts", F.col("period") + 1), F.size("units"))
    return (
        require_history(series, settings.min_series_weeks)
        .withColumn("starts", _period_starts(min_weeks, caution))
        .select("*", F.posexplode_outer("starts").alias("period", "start"))
        .select(
            "product_id",
            add_weeks("first_week", start).alias("from_week"),
            add_weeks("first_week", end - 1).alias("to_week"),
            (end - start).alias("weeks"),
            zero_if_negligible(
                array_mean(F.slice("units", start + 1, end - start))
            ).alias("mean_units"),
        )
    )


def trim_to_last_shift(
    series: DataFrame,
    min_weeks: int = 4,
    caution: float = 3.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return only the series with a level shift, each trimmed to its last segment.

    See ``detect_level_shifts`` for how segments are chosen.
    """
    shifted = (
        require_history(series, settings.min_series_weeks)
        .withColumn("start", F.element_at(_period_starts(min_weeks, caution), -1))
        .filter(F.col("start") > 0)
    )
    return align_series_start(shifted, add_weeks("first_week", F.col("start"))).drop(
        "start"
    )


def _period_starts(min_weeks: int, caution: float) -> Column:
    solver = partial(_find_change_points, min_weeks=min_weeks, caution=caution)
    fit = fit_per_series(solver, {"starts": "array<int>"}, F.col("units"))
    return F.coalesce(fit["starts"], F.lit([0]))


def _find_change_points(
    units: np.ndarray, min_weeks: int, caution: float
) -> dict[str, list]:
    num_series, num_weeks = units.shape
    noise_variance = (np.diff(units) ** 2).mean(axis=1) / 2
    penalty = caution * np.log(num_weeks) * noise_variance[:, None]
    centred = np.hstack(
        [np.zeros((num_series, 1)), units - units.mean(axis=1, keepdims=True)]
    )
    cum_sums = centred.cumsum(axis=1)
    cum_squares = (centred**2).cumsum(axis=1)

    # ``costs[:, end, start]`` is the minimum cost of weeks [0, end) with last segment [start, end).
    costs = np.full((num_series, num_weeks + 1, num_weeks), np.inf)
    min_costs = np.full((num_series, num_weeks + 1), np.inf)
    min_costs[:, 0] = 0
    for end in range(min_weeks, num_weeks + 1):
        starts = np.arange(end - min_weeks + 1)
        explained = (cum_sums[:, [end]] - cum_sums[:, starts]) ** 2 / (end - starts)
        sse = cum_squares[:, [end]] - cum_squares[:, starts] - explained
        costs[:, end, starts] = min_costs[:, starts] + sse + penalty
        min_costs[:, end] = costs[:, end].min(axis=1)

    def backtrack(row: int) -> list[int]:
        boundaries = [num_weeks]
        tolerance = EPSILON * min_costs[row, num_weeks]
        while (end := boundaries[0]) > 0:
            excess_cost = costs[row, end] - min_costs[row, end]
            boundaries.insert(0, int(np.argmax(excess_cost <= tolerance)))
            tolerance -= excess_cost[boundaries[0]]
        return boundaries[:-1]

    return {
        "starts": [
            backtrack(row) if noise_variance[row] >= EPSILON else [0]
            for row in range(num_series)
        ]
    }
