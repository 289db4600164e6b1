"""Forecasts that exclude history before the most recent level shift in demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.concurrency import together
from stockcast.forecasting.level_shifts import trim_to_last_shift
from stockcast.forecasting.tournament import forecast_any_length, forecast_demand
from stockcast.operators.sales import WEEK_KEY
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize

_RESULT_COLUMNS = ("history_weeks", "forecast", "model", "mse", "used_fallback")


def forecast_from_last_level(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the five-model forecast on both the post-shift history and the full series.

    The main forecast uses the last ``history_weeks`` weeks; the ``whole_*`` columns use the full
    series. A series without a shift is fitted once, so both forecasts match. If the post-shift
    history is too short to backtest, the forecast falls back to the moving average, with
    ``used_fallback`` set and a null ``mse``.

    Shift detection also sees the holdout weeks, so comparing ``mse`` with ``whole_mse`` is biased.
    """

    def materialize_as_struct(forecast: DataFrame, name: str) -> DataFrame:
        return materialize(
            forecast.select(*WEEK_KEY, F.struct(*_RESULT_COLUMNS).alias(name))
        )

    post_shift_series = materialize(trim_to_last_shift(series, settings=settings))
    full_forecast, post_shift_forecast = together(
        lambda: materialize_as_struct(
            forecast_demand(series, settings=settings), "whole"
        ),
        lambda: materialize_as_struct(
            forecast_any_length(post_shift_series, settings=settings), "recent"
        ),
    )
    return full_forecast.join(post_shift_forecast, list(WEEK_KEY), "left").select(
        *WEEK_KEY,
        F.isnotnull("recent").alias("has_shifted"),
        *(F.coalesce("recent", "whole")[name].alias(name) for name in _RESULT_COLUMNS),
        *(
            F.col("whole")[name].alias(f"whole_{name}")
            for name in ("forecast", "model", "mse")
        ),
    )
