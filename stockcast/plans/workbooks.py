"""Jobs that read spreadsheet workbooks.

Each job records unusable files and the rejection reason in a ``quarantined_`` table and continues.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.panel import series_weeks
from stockcast.operators.workbook_checks import check_workbooks
from stockcast.plans.reports import Refresh, write_reports
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources import workbook_files, workbooks
from stockcast.sources.csv_reports import ROTATION
from stockcast.sources.tables import replace_table
from stockcast.storage import materialize, materialize_table, resolve_output_dir


def refresh_reports_from_workbooks(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild all five reports from a folder of workbooks; return the written rotation report."""
    out_dir = resolve_output_dir(spark, out_dir)
    decoded = _decode(workbook_files.scan_workbooks(spark, folder), out_dir)
    rotation_report = _refresh(decoded, out_dir, settings).reports[ROTATION]
    return ROTATION.read_like(rotation_report, out_dir).fillna(
        "", ["code", "description"]
    )


def refresh_run_audit(
    spark: SparkSession,
    sources: DataFrame | Sequence[tuple[str, str]],
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild all five reports from a workbook manifest and record counts for each stage.

    ``sources`` is an ordered list of ``(kind, path)`` pairs for files or folders, or a DataFrame of
    ``file_id, sheet_kind, path``. Paths are literal, and missing paths are quarantined as
    ``not_found``. The counts are written to ``run_audit`` once the reports are complete.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    decoded = _decode(workbook_files.read_workbooks(spark, sources), out_dir)
    refresh = _refresh(decoded, out_dir, settings)
    files = workbooks.get_file_statuses(decoded)
    is_ok = F.col("status") == workbooks.OK
    is_recent = F.col("weeks_ago") <= settings.rotation_lookback
    row_count = F.count("*")

    def count_by_kind(condition: Column) -> dict[str, Column]:
        return {
            k: F.count_if(condition & (F.col("sheet_kind") == k))
            for k in workbooks.SHEET_SCHEMAS
        }

    unknown_count = F.count_if(F.col("status") == workbooks.UNKNOWN_KIND)
    metrics = [
        _stage_metrics("loaded", files, **count_by_kind(is_ok)),
        _stage_metrics(
            "quarantined", files, **count_by_kind(~is_ok), unknown_kind=unknown_count
        ),
        *[
            _stage_metrics(
                "read", workbooks.parse_sheet_rows(decoded, k), **{k: row_count}
            )
            for k in workbooks.SHEET_SCHEMAS
        ],
        _stage_metrics(
            "derived",
            refresh.weekly,
            order_lines=F.sum("order_count"),
            weekly_sales=row_count,
            rotation_classes=F.count_distinct(F.when(is_recent, F.col("product_id"))),
        ),
        _stage_metrics("derived", refresh.series, demand_panel=F.sum(series_weeks())),
        _stage_metrics(
            "forecast", refresh.forecast, products=F.count_distinct("product_id")
        ),
        *[
            _stage_metrics(
                "written", report.read_text(spark, out_dir), **{report.name: row_count}
            )
            for report in refresh.reports
        ],
    ]
    return replace_table(
        reduce(DataFrame.union, metrics).repartition(1), out_dir, "run_audit"
    )


def ingest_product_workbooks(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product workbooks in a folder into a typed ``products`` table."""
    return _ingest(spark, folder, "products", out_dir)


def ingest_movement_workbooks(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load the movement workbooks in a folder into a typed ``movements`` table."""
    return _ingest(spark, folder, "movements", out_dir)


def ingest_inventory_workbooks(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load the inventory workbooks in a folder into a typed ``inventory`` table."""
    return _ingest(spark, folder, "inventory", out_dir)


def validate_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every file in the ``workbooks`` table and flag duplicates."""
    files = materialize(
        check_workbooks(workbook_files.read_workbooks_table(spark, data_dir))
    )
    _quarantine(files, resolve_output_dir(spark, out_dir))
    return files.drop("file_path", "sha256")


def _ingest(
    spark: SparkSession, folder: str, kind: str, out_dir: str | None
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir)
    files = workbook_files.scan_workbooks(spark, folder, kind)
    decoded = _decode(files, out_dir, f"quarantined_{kind}_workbooks")
    return replace_table(_input_table(decoded, kind), out_dir, kind)


def _decode(
    files: DataFrame, out_dir: str, table: str = "quarantined_workbooks"
) -> DataFrame:
    decoded = materialize_table(workbooks.decode_workbooks(files))
    _quarantine(workbooks.get_file_statuses(decoded), out_dir, table)
    return decoded


def _input_table(decoded: DataFrame, kind: str) -> DataFrame:
    rows = workbooks.parse_sheet_rows(decoded, kind)
    return workbook_files.assign_source_row_order(rows) if kind == "movements" else rows


def _refresh(decoded: DataFrame, out_dir: str, settings: Settings) -> Refresh:
    tables = [
        _input_table(decoded, kind) for kind in ("products", "movements", "inventory")
    ]
    return write_reports(*tables, out_dir, settings)


def _quarantine(
    files: DataFrame, out_dir: str, table: str = "quarantined_workbooks"
) -> None:
    rejected_files = files.filter(F.col("status") != workbooks.OK)
    replace_table(rejected_files.select(*workbooks.FILE_STATUS_SCHEMA), out_dir, table)


def _stage_metrics(stage: str, rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one ``stage, item, total`` row for each named aggregate over ``rows``."""
    entries = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("item"),
            F.coalesce(agg_expr, F.lit(0)).alias("total"),
        )
        for name, agg_expr in aggregates.items()
    ]
    return rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
