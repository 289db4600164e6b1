"""Jobs that compare inventory with sales and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.forecasting.models import CHEAP_MODELS
from stockcast.forecasting.tournament import forecast_demand
from stockcast.operators import (
    aging,
    replenishment,
    rotation,
    sales,
    stock,
    stock_history,
)
from stockcast.operators.panel import collect_series
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each product's stock and reserved quantities across warehouses."""
    return stock.consolidate_stock(Inputs(spark, data_dir).table("inventory"))


def dead_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stock with few or no sales, with its idle time and the warehouse holding the most."""
    inputs = Inputs(spark, data_dir, settings)
    return replenishment.dead_stock(inputs.sales(), inputs.table("inventory"), settings)


def stock_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each warehouse's stock by receipt age, including products that still sell."""
    inputs = Inputs(spark, data_dir)
    return aging.stock_aging(
        *map(inputs.table, ("movements", "inventory")), settings=settings
    )


def fast_mover_cover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weeks of cover per fast mover and flag expected stockouts within the lead time."""
    inputs = Inputs(spark, data_dir, settings)
    return replenishment.fast_mover_cover(
        inputs.master(), inputs.sales(), inputs.table("inventory"), settings
    )


def reorder_proposals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose an order quantity for each fast mover whose stock does not cover lead-time demand."""
    inputs = Inputs(spark, data_dir, settings)
    master = inputs.master()
    inventory = inputs.table("inventory")
    forecast = forecast_demand(inputs.series(), CHEAP_MODELS, settings)
    return replenishment.reorder_proposals(master, forecast, inventory)


def reorder_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each fast mover's safety stock and reorder point from its past forecast errors."""
    inputs = Inputs(spark, data_dir, settings)
    master = inputs.master()
    inventory = inputs.table("inventory")
    return replenishment.reorder_points(
        master, inputs.series(), inventory, settings=settings
    )


def transfer_proposals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose transfers from warehouses with dead stock to those at risk of a stockout."""
    inputs = Inputs(spark, data_dir, settings)
    positions = rotation.warehouse_rotation(
        inputs.lines(), inputs.table("inventory"), settings
    )
    return replenishment.transfer_proposals(positions, settings)


def forecast_by_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each product's forecast to the warehouses that ship it and include their stock."""
    inputs = Inputs(spark, data_dir, settings)
    inventory = inputs.table("inventory")
    shipments = replenishment.weekly_shipments(inputs.lines())
    series = collect_series(
        replenishment.sum_across_warehouses(shipments), settings=settings
    )
    forecast = forecast_demand(series, CHEAP_MODELS, settings)
    return replenishment.forecast_by_warehouse(shipments, forecast, inventory, settings)


def warehouse_rotation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign rotation classes per warehouse to identify dead stock that sells elsewhere."""
    inputs = Inputs(spark, data_dir, settings)
    positions = rotation.warehouse_rotation(
        inputs.lines(), inputs.table("inventory"), settings
    )
    return positions.drop("reserved_quantity")


def vendor_class_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up stock, sales, dead products and stockouts by vendor and class, with subtotals."""
    inputs = Inputs(spark, data_dir, settings)
    return replenishment.vendor_class_rollup(
        inputs.master(), inputs.sales(), inputs.table("inventory"), settings
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's turnover (sales / average stock) over the stock snapshot period."""
    inputs = Inputs(spark, data_dir, settings)
    history = inputs.table("inventory_history")
    return stock_history.inventory_turnover(inputs.lines(), history, settings)


def stockout_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the historical stockout periods of the current fast movers."""
    inputs = Inputs(spark, data_dir, settings)
    history = inputs.table("inventory_history")
    return stock_history.stockout_spells(inputs.lines(), history, settings)


def rotation_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return products added, removed or reclassified in the rotation report since last week."""
    inputs = Inputs(spark, data_dir, settings)
    previous_stock = stock.latest_export(inputs.table("inventory_history"))
    previous, current = sales.previous_and_current_sales(
        inputs.table("movements"), 0, settings
    )
    return rotation.rotation_changes(
        old=rotation.stocked_or_fast_movers(previous, previous_stock, settings),
        new=rotation.stocked_or_fast_movers(
            current, inputs.table("inventory"), settings
        ),
    )
