"""Persisted Holt-Winters models, fitted once and updated incrementally each week."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.forecasting.holt_winters import (
    OPTIMAL_FIT_FIELDS,
    predict_from_state,
    optimal_holt_winters,
)
from stockcast.functions.series import drop_first, drop_last
from stockcast.functions.weeks import add_weeks
from stockcast.operators.panel import fitting_task_count, require_history
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.batch_tables import BatchTable

logger = logging.getLogger(__name__)

STORED_MODEL_FIELDS = {
    "product_id": "bigint",
    "fitted_through": "date",
    **OPTIMAL_FIT_FIELDS,
    "new_errors": "array<double>",
    "seen_through": "date",
}
_WEEK = timedelta(weeks=1)


class ModelStore:
    """A versioned table of models stored at ``path``. Each change writes a full snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._versions = BatchTable(spark, path, STORED_MODEL_FIELDS)
        self._settings = settings

    def current_week(self) -> date | None:
        """Return the latest week processed by every model, or ``None`` if the store is empty."""
        return self._models().agg(F.min("seen_through")).first()[0]

    def enrol(self, series: DataFrame, held_back: int = 0) -> None:
        """Sync the store to the series with two full seasons before their last ``held_back`` weeks.

        Existing models of eligible products are unchanged. New products are fitted without the
        held-back weeks, which ``catch_up`` applies later. All other models are dropped from the new
        snapshot but remain in earlier versions; a product that becomes eligible again is refitted.
        """
        period = self._settings.season_weeks
        models = self._models()
        eligible = require_history(series, 2 * period + held_back)
        num_new, num_retired = (
            eligible.join(models, "product_id", "full")
            .agg(
                F.count_if(F.isnull("seen_through")), F.count_if(F.isnull("last_week"))
            )
            .first()
        )
        logger.info("Enrolling %d products and retiring %d", num_new, num_retired)
        if not num_new and not num_retired:
            return
        fitted_through = add_weeks("last_week", -held_back)
        new_models = (
            eligible.join(models, "product_id", "left_anti")
            .repartition(fitting_task_count(series.sparkSession, num_new), "product_id")
            .withColumn(
                "fit",
                optimal_holt_winters(drop_last(F.col("units"), held_back), period),
            )
            .select(
                "product_id",
                fitted_through.alias("fitted_through"),
                "fit.*",
                F.array().alias("new_errors"),
                fitted_through.alias("seen_through"),
            )
        )
        self._publish(
            models.join(eligible, "product_id", "left_semi").unionByName(new_models)
        )

    def take_in(self, sales: DataFrame, week: date) -> None:
        """Update the models with one week of ``product_id, units`` rows.

        Products missing from ``sales`` are treated as having zero sales. Models that have already
        processed ``week`` are unchanged.

        Raises:
            ValueError: If no models are stored, or ``week`` would leave a gap for any of them.
        """
        current = self.current_week()
        if current is not None and week <= current:
            return
        if current != week - _WEEK:
            raise ValueError(
                f"The models must have seen the week before {week}, not {current}"
            )
        level, trend, error, seasonal = (
            *map(F.col, ("level", "trend", "error")),
            F.col("season")[0],
        )
        updates = {
            "level": level + trend + F.col("alpha") * error,
            "trend": trend + F.col("alpha") * F.col("beta") * error,
            "season": F.array_append(
                drop_first(F.col("season"), 1), seasonal + F.col("gamma") * error
            ),
            "new_errors": F.array_append("new_errors", error),
            "seen_through": F.lit(week),
        }
        is_stale = F.col("seen_through") < week
        self._publish(
            self._models()
            .join(sales.select("product_id", "units"), "product_id", "left")
            .withColumn(
                "error", F.coalesce("units", F.lit(0.0)) - level - trend - seasonal
            )
            .withColumns(
                {n: F.when(is_stale, v).otherwise(F.col(n)) for n, v in updates.items()}
            )
        )

    def catch_up(self, weekly_sales: DataFrame, last_week: date) -> None:
        """Apply weekly sales in order until every model has processed ``last_week``."""
        week = self.current_week()
        while week is not None and week < last_week:
            week += _WEEK
            self.take_in(weekly_sales.filter(F.col("week_start") == week), week)

    def forecast(self) -> DataFrame:
        """Return each model's parameters, errors since fitting and ``predictions``."""
        state_cols = ("level", "trend", "season")
        predictions = predict_from_state(F.struct(*state_cols), self._settings.horizon)
        return (
            self._models()
            .withColumn("predictions", predictions)
            .drop(*state_cols, "seen_through")
        )

    def _models(self) -> DataFrame:
        return self._versions.read(self._versions.batches()[-1:])

    def _publish(self, models: DataFrame) -> None:
        self._versions.append(models, max(self._versions.batches(), default=0) + 1)
