"""Replenishment planning: dead stock, shortages, and reorder and transfer proposals.

``master`` is the cleaned product master and ``sales`` is as in the rotation module. Every input
is first aggregated to one row per join key, so duplicate IDs cause neither skew nor join fan-out.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import (
    MAX_WHOLE_UNITS,
    clamp_non_negative,
    round_up_to,
    total,
)
from stockcast.functions.rules import first_match
from stockcast.functions.series import one_step_errors, smoothed_levels, sum_of_squares
from stockcast.operators.panel import series_weeks
from stockcast.operators.rotation import (
    is_dead_stock,
    is_fast_mover,
    is_stockout,
    join_stock_rotation,
    recent_rotation,
    rotation_stats,
)
from stockcast.operators.sales import (
    WEEK_KEY,
    materialize_with_weeks_ago,
    trailing_weeks,
)
from stockcast.operators.stock import (
    POSITION_KEY,
    consolidate_stock,
    is_stocked,
    stock_positions,
)
from stockcast.settings import DEFAULTS, Settings

# Aggregation levels of the vendor rollup, indexed by grouping ID.
GRAINS = ("vendor_class", "vendor", "class", "total")


def dead_stock(
    sales: DataFrame, inventory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dead-stock products with their idle weeks and the warehouse holding the most stock."""
    top_warehouses = (
        stock_positions(inventory.filter(F.isnotnull("wh_id")))
        .groupBy("product_id")
        .agg(
            F.min_by("wh_id", F.struct(-F.col("stock"), "wh_id")).alias("top_wh_id"),
            F.max("stock").alias("top_wh_stock"),
        )
    )
    return (
        join_stock_rotation(rotation_stats(sales, settings), inventory)
        .filter(is_dead_stock(settings))
        .select(
            "product_id", "stock", "reserved_quantity", "last_sale_week", "idle_weeks"
        )
        .join(top_warehouses, "product_id", "left")
    )


def fast_mover_cover(
    master: DataFrame,
    sales: DataFrame,
    inventory: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each fast mover's weeks of cover and whether available stock lasts the lead time."""
    sold = F.col("total_units")
    available = F.col("available")
    lookback = settings.rotation_lookback
    cover_weeks = F.when(
        sold > 0, F.greatest(available, F.lit(0.0)) / (sold / lookback)
    )
    status = first_match(
        {
            "out": ~is_stocked(settings),
            "no_lead_time": F.isnull("lead_days"),
            "short": (sold > 0)
            & (available * (7 * lookback) < sold * F.col("lead_days")),
        },
        otherwise="covered",
    )
    return (
        join_stock_rotation(recent_rotation(sales, settings), inventory)
        .filter(is_fast_mover())
        .select("product_id", "cls", sold, "stock", available)
        .join(_longest_lead_times(master), "product_id", "left")
        .withColumns({"cover_weeks": cover_weeks, "status": status})
    )


def purchase_terms(master: DataFrame) -> DataFrame:
    """Return lead time, vendor and pack size from each product's row with the shortest lead time."""
    return (
        master.groupBy("product_id")
        .agg(F.min(F.struct("sale_delay", "vendor_id", "multiple")).alias("terms"))
        .select("product_id", "terms.*")
        .withColumn(
            "multiple", F.when(F.col("multiple") > 0, F.col("multiple")).otherwise(1.0)
        )
    )


def reorder_proposals(
    master: DataFrame, forecast: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Propose orders so available stock covers forecast lead-time demand, with no safety stock."""
    demand = forecast.groupBy("product_id").agg(
        F.avg("forecast").alias("weekly_forecast")
    )
    shortfall = F.col("weekly_forecast") * F.col("sale_delay") / 7 - F.col("available")
    return (
        demand.join(purchase_terms(master), "product_id")
        .join(consolidate_stock(inventory), "product_id", "left")
        .fillna(0.0, "available")
        .select(
            "product_id",
            "vendor_id",
            "sale_delay",
            "multiple",
            "weekly_forecast",
            "available",
        )
        .withColumn("need", F.round(shortfall, 6))
        .filter(F.col("need") > 0)
        .withColumn("order_qty", round_up_to(F.col("need"), F.col("multiple")))
    )


def reorder_points(
    master: DataFrame,
    series: DataFrame,
    inventory: DataFrame,
    service_level: float = 0.95,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each fast mover's reorder point and whether available stock is below it.

    The reorder point is smoothed lead-time demand plus safety stock for the given ``service_level``,
    assuming weekly errors are independent and normally distributed with their historical variance.

    Every fast mover has a row. Its ``status`` is ``due``, ``covered``, or the reason it has no
    reorder point: ``no_lead_time`` in the cleaned master, or ``short_history``.
    """
    levels, errors = F.col("levels"), F.col("errors")
    past_errors = one_step_errors(F.col("units"), levels, settings.min_training_weeks)
    demand = (
        series.withColumn(
            "levels", smoothed_levels(F.col("units"), settings.smoothing_weight)
        )
        .withColumn(
            "errors", F.when(series_weeks() >= settings.min_series_weeks, past_errors)
        )
        .select(
            "product_id",
            clamp_non_negative(F.element_at(levels, -1)).alias("weekly_demand"),
            F.sqrt(sum_of_squares(errors) / F.size(errors)).alias("weekly_error"),
        )
    )
    lead_weeks = F.col("lead_days") / 7
    safety_stock = (
        NormalDist().inv_cdf(service_level) * F.col("weekly_error") * F.sqrt(lead_weeks)
    )
    reorder_point = F.col("weekly_demand") * lead_weeks + safety_stock
    status = first_match(
        {
            "no_lead_time": F.isnull("lead_days"),
            "short_history": F.isnull("weekly_error"),
            "due": F.col("available") < F.col("reorder_point"),
        },
        otherwise="covered",
    )
    return (
        demand.join(_longest_lead_times(master), "product_id", "left")
        .withColumns({"safety_stock": safety_stock, "reorder_point": reorder_point})
        .join(
            consolidate_stock(inventory).select("product_id", "available"),
            "product_id",
            "left",
        )
        .fillna(0.0, "available")
        .withColumn("status", status)
    )


def transfer_proposals(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose whole-unit transfers from warehouses with dead stock to those with a shortfall.

    ``positions`` is the result of ``warehouse_rotation``. A warehouse has a shortfall if the product
    is a fast mover there and available stock does not cover the horizon. The largest surplus is
    allocated to the largest shortfall first. Quantities that are infinite or exceed
    ``MAX_WHOLE_UNITS`` are data errors, so their positions are excluded as source and destination.
    """
    available = F.col("stock") - F.greatest("reserved_quantity", F.lit(0.0))
    demand = F.col("total_units") * settings.horizon / settings.rotation_lookback
    is_source = is_dead_stock(settings)
    quantity = F.when(is_source, F.floor(available)).when(
        is_fast_mover(), F.ceil(demand - available)
    )
    # Compute separate running totals of surpluses and shortfalls, then sort them together. Each
    # interval between consecutive totals maps to one source and destination, avoiding a cross join.
    size_window = Window.partitionBy("product_id", "gives").orderBy(
        F.desc("amount"), "wh_id"
    )
    match_window = Window.partitionBy("product_id").orderBy(F.desc("end"))
    return (
        positions.select(
            *POSITION_KEY, is_source.alias("gives"), quantity.alias("amount")
        )
        .filter(F.col("amount").between(1, MAX_WHOLE_UNITS))
        .withColumn("end", F.sum("amount").over(size_window))
        .select(
            "product_id",
            F.last(F.expr("IF(gives, wh_id, NULL)"), True)
            .over(match_window)
            .alias("from_wh_id"),
            F.last(F.expr("IF(gives, NULL, wh_id)"), True)
            .over(match_window)
            .alias("to_wh_id"),
            (F.col("end") - F.lead("end", default=0).over(match_window)).alias("units"),
        )
        .dropna()
        .filter(F.col("units") > 0)
    )


def weekly_shipments(lines: DataFrame) -> DataFrame:
    """Sum net ``units`` and ``shipped`` units (excluding returns) by product, warehouse and week.

    The result is materialized with ``weeks_ago`` for reuse in forecasting and warehouse allocation.
    """
    quantity = F.col("product_qty")
    return materialize_with_weeks_ago(
        lines.groupBy(*POSITION_KEY, "week_start").agg(
            F.sum(quantity).alias("units"),
            F.sum(F.when(quantity > 0, quantity)).alias("shipped"),
        )
    )


def sum_across_warehouses(shipments: DataFrame) -> DataFrame:
    """Aggregate ``weekly_shipments`` to total units per product and week."""
    return shipments.groupBy(*WEEK_KEY, "weeks_ago").agg(F.sum("units").alias("units"))


def forecast_by_warehouse(
    shipments: DataFrame,
    forecast: DataFrame,
    inventory: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Allocate each product's total forecast to warehouses in proportion to recent shipments."""
    recent_shipments = (
        trailing_weeks(shipments, settings.rotation_lookback)
        .dropna(subset=["wh_id", "shipped"])
        .groupBy(*POSITION_KEY)
        .agg(F.sum("shipped").alias("shipped"))
    )
    demand = forecast.groupBy("product_id").agg(F.sum("forecast").alias("demand"))
    share = F.col("shipped") / F.sum("shipped").over(Window.partitionBy("product_id"))
    return (
        recent_shipments.join(stock_positions(inventory), list(POSITION_KEY), "left")
        .join(demand, "product_id")
        .select(
            *POSITION_KEY,
            share.alias("share"),
            (share * F.col("demand")).alias("forecast_units"),
            F.coalesce("stock", F.lit(0.0)).alias("stock"),
        )
    )


def vendor_class_rollup(
    master: DataFrame,
    sales: DataFrame,
    inventory: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate stock, recent sales, dead stock and stockouts by vendor and class, with subtotals."""
    vendors = master.groupBy("product_id").agg(F.min("vendor_id").alias("vendor_id"))
    metrics = {
        "products": F.count("*"),
        "stock": F.sum("stock"),
        "total_units": total("total_units"),
        "dead_products": F.count_if("is_dead"),
        "stockouts": F.count_if("is_out"),
    }
    grain = F.lit(list(GRAINS))[F.grouping_id()]
    return (
        join_stock_rotation(recent_rotation(sales, settings), inventory)
        .join(vendors, "product_id", "left")
        .withColumns(
            {"is_dead": is_dead_stock(settings), "is_out": is_stockout(settings)}
        )
        .cube("vendor_id", "cls")
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("grain", "vendor_id", "cls", *metrics)
    )


def _longest_lead_times(master: DataFrame) -> DataFrame:
    return master.groupBy("product_id").agg(F.max("sale_delay").alias("lead_days"))
