"""A common interface for the five candidate forecasting models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.forecasting.arima import arima
from stockcast.forecasting.boosted_trees import boosted_trees
from stockcast.forecasting.holt_winters import holt_winters
from stockcast.functions.series import smoothed_level, tail_mean
from stockcast.settings import Settings


@dataclass(frozen=True)
class ForecastProblem:
    """The training data and prediction inputs for a model.

    Attributes:
        units: The training series.
        features: Feature rows for the training weeks after the warm-up period.
        ahead: One feature row for each week to predict.
        steps: The number of weeks to predict.
    """

    units: Column
    features: Column
    ahead: Column
    steps: int


@dataclass(frozen=True)
class Model:
    """A forecasting method.

    Attributes:
        name: The label used in reports.
        predict: Builds the array of raw predictions, which is null where the fit fails.
        uses_features: Whether the model requires feature rows.
        safety_floor: The minimum forecast, as a fraction of the recent weekly mean.
    """

    name: str
    predict: Callable[[ForecastProblem, Settings], Column]
    uses_features: bool = False
    safety_floor: float | None = None

    def floored(self, predictions: Column, recent_mean: Column) -> Column:
        """Clip ``predictions`` from below at the model's safety floor, if it has one."""
        if self.safety_floor is None:
            return predictions
        floor = self.safety_floor * recent_mean
        return F.transform(
            predictions, lambda prediction: F.greatest(prediction, floor)
        )


def _moving_average(problem: ForecastProblem, settings: Settings) -> Column:
    return F.array_repeat(
        tail_mean(problem.units, settings.average_weeks), problem.steps
    )


def _smoothing(problem: ForecastProblem, settings: Settings) -> Column:
    return F.array_repeat(
        smoothed_level(problem.units, settings.smoothing_weight), problem.steps
    )


def _holt_winters(problem: ForecastProblem, settings: Settings) -> Column:
    return holt_winters(problem.units, problem.steps, settings.season_weeks).predictions


def _arima(problem: ForecastProblem, _: Settings) -> Column:
    return arima(problem.units, problem.steps).predictions


def _boosted_trees(problem: ForecastProblem, _: Settings) -> Column:
    return boosted_trees(problem.units, problem.features, problem.ahead).predictions


MOVING_AVERAGE = Model("MA", _moving_average)
SMOOTHING = Model("EWM", _smoothing)
HOLT_WINTERS = Model("HW", _holt_winters)
ARIMA = Model("ARIMA", _arima)
BOOSTED_TREES = Model("XGB", _boosted_trees, uses_features=True, safety_floor=0.5)

# The order breaks ties between equal scores.
CHEAP_MODELS = (MOVING_AVERAGE, SMOOTHING)
ALL_MODELS = (*CHEAP_MODELS, HOLT_WINTERS, ARIMA, BOOSTED_TREES)
