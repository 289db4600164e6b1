"""Hierarchical reconciliation of product, vendor and total forecasts into one purchasing plan.

The plan is the coherent, non-negative weighted least-squares fit to the base forecasts. It uses
structural scaling: each node's squared deviation is divided by its product count (Athanasopoulos
et al., 2017).

At the optimum, each product's plan is its base forecast minus a per-vendor adjustment (``cut``),
floored at 0. That adjustment is the vendor's planned excess over its forecast, per product, plus
the same quantity for the total. The active (positive) products always form a prefix of a sort
order, and assuming too short or too long a prefix only lowers an adjustment. Each adjustment is
therefore a maximum over running totals, which needs no iteration and never collects all of a
vendor's products in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.forecasting.models import CHEAP_MODELS
from stockcast.forecasting.tournament import backtest, refit_winners
from stockcast.functions.numbers import clamp_non_negative, zero_if_negligible
from stockcast.operators.ordering import running_totals
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize

PRODUCT = "product"
VENDOR = "vendor"
TOTAL = "total"

_NODE_COLUMNS = ("grain", "vendor_id", "product_id", "products")
_RANK_ORDER = ("rank", "product_id")


def base_forecasts(
    master: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast weekly demand for each product, each vendor and the total with its best cheap model.

    Each product is assigned its lowest ``vendor_id`` in the cleaned ``master``. Products without
    a vendor form their own group.
    """
    vendors = master.groupBy("product_id").agg(F.min("vendor_id").alias("vendor_id"))
    products = series.join(vendors, "product_id", "left").withColumns(
        {"grain": F.lit(PRODUCT), "products": F.lit(1)}
    )
    span = ("first_week", "last_week")
    grain = F.when(F.grouping("vendor_id") == 0, VENDOR)
    rollups = (
        products.select(
            "vendor_id", *span, F.posexplode("units").alias("week", "units")
        )
        .groupingSets(
            [[*span, "week", "vendor_id"], [*span, "week"]], *span, "week", "vendor_id"
        )
        .agg(
            grain.otherwise(TOTAL).alias("grain"),
            F.count("*").alias("products"),
            F.sum("units").alias("units"),
        )
        .groupBy("grain", "vendor_id", "products", *span)
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "units")))["units"].alias(
                "units"
            )
        )
    )
    nodes = products.unionByName(rollups, allowMissingColumns=True)
    forecast = zero_if_negligible(clamp_non_negative(F.col("forecasts")[0])).alias(
        "base_forecast"
    )
    refitted = refit_winners(
        backtest(nodes, CHEAP_MODELS, settings), CHEAP_MODELS, settings
    )
    return refitted.select(*_NODE_COLUMNS, "best.model", forecast)


def reconcile_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add the reconciled ``plan_forecast`` column to the output of ``base_forecasts``."""
    # Wrap the join key in a struct to make the vendor joins null-safe.
    nodes = materialize(forecasts.withColumn("vendor", F.struct("vendor_id")))
    products, vendors, total = (
        nodes.filter(F.col("grain") == grain) for grain in (PRODUCT, VENDOR, TOTAL)
    )
    total_row = total.first()
    if total_row is None:
        return nodes.drop("vendor").withColumn("plan_forecast", F.col("base_forecast"))

    base = F.col("base_forecast")
    size = F.col("size").cast("double")
    num_active = F.col("kept")
    targets = vendors.select(
        "vendor", F.col("products").alias("size"), base.alias("target")
    )
    sums = {"kept": F.lit(1), "supply": base}
    by_forecast = running_totals(
        products.withColumn("rank", -base), _RANK_ORDER, sums, ["vendor"]
    )
    ranked = materialize(by_forecast.join(targets, "vendor"))
    excess = F.col("supply") - F.col("target")

    # A product is active while the total-level adjustment is below its breakpoint (``limit``).
    # Below that point, each unit decrease in the adjustment raises the total by ``give``.
    breakpoints = ranked.select(
        "product_id",
        (base - (excess - num_active * base) / size).alias("limit"),
        (size * size / (size + num_active) / (size + num_active - 1)).alias("give"),
    )
    sums = {"gives": F.col("give"), "reach": F.col("give") * F.col("limit")}
    by_limit = running_totals(
        breakpoints.withColumn("rank", -F.col("limit")), _RANK_ORDER, sums
    )
    candidates = (F.col("reach") - total_row.base_forecast) / (
        total_row.products + F.col("gives")
    )
    max_candidate = by_limit.agg(F.max(candidates)).first()[0]
    total_adjustment = max(max_candidate, -total_row.base_forecast / total_row.products)

    adjustment = F.max((excess + size * total_adjustment) / (size + num_active)).alias(
        "cut"
    )
    reconciled = products.join(
        ranked.groupBy("vendor").agg(adjustment), "vendor"
    ).withColumn(
        "plan_forecast", zero_if_negligible(clamp_non_negative(base - F.col("cut")))
    )
    plan_sum = F.sum("plan_forecast").alias("plan_forecast")
    levels = [
        reconciled,
        vendors.join(reconciled.groupBy("vendor").agg(plan_sum), "vendor"),
        total.withColumn("plan_forecast", reconciled.agg(plan_sum).scalar()),
    ]
    product_plan, vendor_plan, total_plan = (
        df.select(*forecasts.columns, "plan_forecast") for df in levels
    )
    return product_plan.union(vendor_plan).union(total_plan)
