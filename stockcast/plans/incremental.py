"""Jobs that update stored tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.forecasting.model_store import ModelStore
from stockcast.functions.weeks import week_start
from stockcast.operators.panel import collect_series
from stockcast.operators.revisions import ProductMaster, parameter_history
from stockcast.operators.sales import materialize_weekly_sales
from stockcast.operators.sales_store import SalesStore
from stockcast.operators.workbook_sync import WorkbookSync
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.tables import replace_table
from stockcast.storage import resolve_output_dir


def merge_weekly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge movements added since the last run into stored weekly sales and return the changes.

    The first run backfills all rows before the first one dated in the latest week, then merges
    the remaining rows.
    """
    movements = Inputs(spark, data_dir).table("movements")
    store = SalesStore(spark, resolve_output_dir(spark, out_dir))
    first_new_row = (
        _start_of_latest_week(movements) if store.lines.last_batch() is None else None
    )
    if first_new_row is not None:
        store.catch_up(movements, first_new_row - 1)
    last_row = movements.agg(F.max("src_row")).first()[0] or 0
    store.catch_up(movements, last_row)
    return store.weekly_changes(last_row)


def sync_workbook_sales(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Sync stored weekly sales with a folder of movement workbooks and return the updated table.

    Files may be added with any date, overwritten or deleted. Only changed files are decoded.
    """
    sync = WorkbookSync(spark, resolve_output_dir(spark, out_dir))
    sync.run(folder)
    return sync.sales.weekly_sales()


def upsert_product_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    up_to: int | None = None,
) -> DataFrame:
    """Upsert product revisions exported since the last run and return the updated master.

    ``up_to`` is the highest ``rev_id`` to apply, so a backlog can be processed over several runs.
    """
    inputs = Inputs(spark, data_dir)
    products = inputs.table("products")
    revisions = inputs.table("product_revisions")
    master = ProductMaster(
        spark, f"{resolve_output_dir(spark, out_dir)}/product_master", settings
    )
    master.load(products)
    max_rev_id = revisions.agg(F.max("rev_id")).first()[0]
    if max_rev_id is not None:
        master.catch_up(
            revisions, max_rev_id if up_to is None else min(max_rev_id, up_to)
        )
    return master.read()


def update_stored_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each fast mover's stored Holt-Winters model through the latest week, then forecast.

    A new fast mover is fitted with the last ``horizon`` weeks held out, then updated with them to
    measure out-of-sample error. Each model is fitted once and processes each week once. Models
    for products that are no longer fast movers are retired.
    """
    weekly = materialize_weekly_sales(
        Inputs(spark, data_dir).table("movements"), settings
    )
    series = collect_series(weekly, settings=settings)
    store = ModelStore(spark, f"{resolve_output_dir(spark, out_dir)}/models", settings)
    store.enrol(series, held_back=settings.horizon)
    last_week = series.agg(F.max("last_week")).first()[0]
    if last_week is not None:
        store.catch_up(weekly, last_week)
    return store.forecast()


def product_parameter_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``parameter_history``: each product's vendor, multiple and lead time over time."""
    versions = parameter_history(Inputs(spark, data_dir).table("product_revisions"))
    return replace_table(
        versions, resolve_output_dir(spark, out_dir), "parameter_history"
    )


def _start_of_latest_week(movements: DataFrame) -> int | None:
    by_week = movements.groupBy(week_start(F.col("move_date")).alias("week"))
    return (
        by_week.agg(F.min("src_row").alias("start"))
        .agg(F.max_by("start", "week"))
        .first()[0]
    )
