"""Walk-forward backtests of the cheap models: forecast bias and replenishment simulation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import (
    EPSILON,
    published_quantity,
    round_up_to,
    zero_if_negligible,
)
from stockcast.functions.rules import first_match
from stockcast.functions.series import (
    array_mean,
    array_sum,
    drop_first,
    let,
    mean_squared_error,
    moving_averages,
    smoothed_levels,
)
from stockcast.functions.weeks import weeks_between
from stockcast.operators.panel import require_history, series_weeks
from stockcast.operators.replenishment import purchase_terms
from stockcast.settings import DEFAULTS, Settings

# A week counts as a stockout if its unmet demand exceeds this threshold.
_MIN_LOSS = 1e-6


def with_past_forecasts(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``past`` array of ``forecast`` and actual ``units`` for each week with enough history.

    Each forecast uses only earlier weeks and the cheap model that scored best at that time.
    """
    units = F.col("units")
    holdout_weeks = settings.holdout_weeks

    def backtest_week(models: Column, week: Column) -> Column:
        holdout = F.slice(units, week - (holdout_weeks - 1), holdout_weeks)
        average_mse, smoothing_mse = (
            mean_squared_error(
                F.array_repeat(models[name][week - (holdout_weeks + 1)], holdout_weeks),
                holdout,
            )
            for name in ("averages", "levels")
        )
        is_average_best = average_mse <= smoothing_mse * (1 + EPSILON)
        best_forecasts = F.when(is_average_best, models["averages"]).otherwise(
            models["levels"]
        )
        forecast = published_quantity(best_forecasts[week - 1])
        return F.struct(forecast.alias("forecast"), units[week].alias("units"))

    candidates = F.struct(
        moving_averages(units, settings.average_weeks).alias("averages"),
        smoothed_levels(units, settings.smoothing_weight).alias("levels"),
    )
    weeks = F.sequence(F.lit(settings.min_series_weeks), F.size(units) - 1)
    past = let(
        candidates,
        lambda models: F.transform(weeks, lambda week: backtest_week(models, week)),
    )
    return require_history(series, settings.min_series_weeks + 1).withColumn(
        "past", past
    )


def forecast_bias(
    series: DataFrame, threshold: float = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the size and persistence of each product's forecast bias since its first sale.

    ``tracking_signal`` is the cumulative error divided by the mean absolute error. Forecasts are
    flagged as biased when its absolute value exceeds ``threshold``.
    """
    post_launch_index = weeks_between("first_week", "first_sale_week") + 1
    weeks_to_skip = F.greatest(post_launch_index - settings.min_series_weeks, F.lit(0))
    errors = F.transform(
        drop_first(F.col("past"), weeks_to_skip),
        lambda week: zero_if_negligible(week["forecast"] - week["units"]),
    )
    signal = F.try_divide(F.col("weeks") * F.col("mean_error"), F.col("mae"))
    rounded = F.round(signal, 6)
    bias = first_match(
        {"over": rounded > threshold, "under": rounded < -threshold}, "none"
    )
    return (
        with_past_forecasts(series.filter(post_launch_index < series_weeks()), settings)
        .withColumn("errors", errors)
        .select(
            "product_id",
            F.size("errors").alias("weeks"),
            zero_if_negligible(array_mean(F.col("errors"))).alias("mean_error"),
            zero_if_negligible(
                array_mean(F.transform("errors", lambda e: F.abs(e)))
            ).alias("mae"),
            F.size(F.filter("errors", lambda error: error > 0)).alias("over_weeks"),
            F.size(F.filter("errors", lambda error: error < 0)).alias("under_weeks"),
            _longest_same_sign_run(F.col("errors")).alias("longest_run"),
        )
        .withColumns({"tracking_signal": signal, "bias": bias})
    )


def replenishment_backtest(
    master: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate weekly forecast-driven ordering and report fill rate and stock per product.

    The order-up-to policy raises stock plus open orders, in whole packs, to the forecast demand
    over the lead time plus one week. Unmet demand is lost rather than backordered. All metrics
    are null for products without purchase terms.
    """
    lead_weeks = F.col("lead_weeks")

    def compute_target_stock(week: Column) -> Column:
        return (lead_weeks + 1) * week["forecast"]

    def simulate_week(state: Column, week: Column) -> Column:
        stock = state["stock"] + state["due"][0]
        on_order = drop_first(state["due"], 1)
        shortfall = F.round(compute_target_stock(week) - stock - array_sum(on_order), 6)
        order_qty = F.when(
            shortfall > 0, round_up_to(shortfall, F.col("multiple"))
        ).otherwise(0.0)
        demand = F.greatest(week["units"], F.lit(0.0))
        served = F.least(stock, demand)
        return _build_state_struct(
            stock=stock - served,
            due=F.array_append(on_order, order_qty),
            orders=state["orders"] + (shortfall > 0).cast("int"),
            ordered_units=state["ordered_units"] + order_qty,
            demand_units=state["demand_units"] + demand,
            served_units=state["served_units"] + served,
            short_weeks=state["short_weeks"]
            + (demand - served > _MIN_LOSS).cast("int"),
            held=state["held"] + (stock - served),
        )

    zero = F.lit(0.0)
    total_fields = ("ordered_units", "demand_units", "served_units")
    initial_state = _build_state_struct(
        stock=compute_target_stock(F.col("past")[0]),
        due=F.array_repeat(zero, lead_weeks),
        orders=F.lit(0),
        **dict.fromkeys(total_fields, zero),
        short_weeks=F.lit(0),
        held=zero,
    )
    raw_lead_weeks = F.ceil(F.col("sale_delay") / 7).cast("int")
    ordered, demanded, served = (
        zero_if_negligible(F.col("end")[name]) for name in total_fields
    )
    return (
        with_past_forecasts(series, settings)
        .join(purchase_terms(master), "product_id", "left")
        .withColumn(
            "lead_weeks", F.when(raw_lead_weeks < 1, 1).otherwise(raw_lead_weeks)
        )
        .withColumn(
            "end",
            F.when(
                lead_weeks.isNotNull(),
                F.aggregate("past", initial_state, simulate_week),
            ),
        )
        .select(
            "product_id",
            lead_weeks,
            "end.orders",
            ordered.alias("ordered_units"),
            demanded.alias("demand_units"),
            served.alias("served_units"),
            F.try_divide(served, demanded).alias("fill_rate"),
            "end.short_weeks",
            zero_if_negligible(F.col("end.held") / F.size("past")).alias("avg_stock"),
        )
    )


def _longest_same_sign_run(errors: Column) -> Column:
    """Return the length of the longest run of consecutive errors with the same sign.

    The accumulator's ``run`` length is negative during a run of negative errors.
    """

    def update_run(state: Column, error: Column) -> Column:
        sign = F.signum(error).cast("int")
        run = F.when(state["run"] * sign > 0, state["run"] + sign).otherwise(sign)
        return _build_state_struct(
            run=run, longest=F.greatest(state["longest"], F.abs(run))
        )

    filled_errors = F.transform(errors, lambda error: F.nanvl(error, F.lit(0.0)))
    return F.aggregate(
        filled_errors, _build_state_struct(run=F.lit(0), longest=F.lit(0)), update_run
    )["longest"]


def _build_state_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
