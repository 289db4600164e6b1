"""Validation checks for incoming workbooks, reported as one row per file."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import total
from stockcast.sources.workbooks import (
    FILE_STATUS_SCHEMA,
    OK,
    SHEET_SCHEMAS,
    decode_workbooks,
    get_file_statuses,
    parse_sheet_rows,
)
from stockcast.storage import materialize, materialize_table

# The column of each sheet whose sum serves as a control total.
CONTROL_COLUMNS = {
    "products": "multiple",
    "movements": "product_qty",
    "inventory": "on_hand",
}


def control_totals(statuses: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add each file's row count, distinct product count and total quantity across ``tables``."""
    amount_dfs = [
        table.selectExpr(
            "file_path", "product_id", f"{CONTROL_COLUMNS[kind]} AS amount"
        )
        for kind, table in tables.items()
    ]
    totals = (
        reduce(DataFrame.unionByName, amount_dfs)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
            total("amount").alias("quantity"),
        )
    )
    return statuses.join(totals, "file_path", "left").fillna(0, totals.columns[1:])


def check_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each file's status, with ``data_rows`` if valid and ``copy_of`` if a duplicate."""
    decoded = materialize_table(decode_workbooks(workbooks))
    statuses = get_file_statuses(decoded)
    # Materialize separately so Spark can split a skewed join when one file has many duplicates.
    duplicates = materialize(
        statuses.groupBy("sha256")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    tables = {kind: parse_sheet_rows(decoded, kind) for kind in SHEET_SCHEMAS}
    return control_totals(statuses.join(duplicates, "sha256", "left"), tables).select(
        *FILE_STATUS_SCHEMA,
        F.when(F.col("status") == OK, F.col("row_count")).alias("data_rows"),
        F.when(F.col("file_id") > F.col("original"), F.col("original")).alias(
            "copy_of"
        ),
    )
