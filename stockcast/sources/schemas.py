"""Schema definitions and schema enforcement for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

PRODUCTS: Schema = {
    "product_id": "bigint",
    "default_code": "string",
    "description": "string",
    "vendor_id": "bigint",
    "multiple": "double",
    "sale_delay": "double",
}
MOVEMENTS: Schema = {
    "src_row": "bigint",
    "mov_id": "bigint",
    "so": "string",
    "product_id": "bigint",
    "wh_id": "bigint",
    "customer_id": "bigint",
    "product_qty": "double",
    "move_date": "timestamp_ntz",
}
INVENTORY: Schema = {
    "product_id": "bigint",
    "wh_id": "bigint",
    "on_hand": "double",
    "reserved_quantity": "double",
}
INVENTORY_HISTORY: Schema = {"exported_at": "timestamp_ntz", **INVENTORY}
PRODUCT_REVISIONS: Schema = {
    "rev_id": "bigint",
    "exported_at": "timestamp_ntz",
    **PRODUCTS,
}
WORKBOOKS: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "sheet_kind": "string",
    "file_bytes": "binary",
}
# Lineage columns for rows loaded from a workbook. The key is (file_path, sheet_row).
ROW_ORIGIN: Schema = {"file_path": "string", "file_id": "bigint", "sheet_row": "int"}

TABLES: Mapping[str, Schema] = {
    "products": PRODUCTS,
    "movements": MOVEMENTS,
    "inventory": INVENTORY,
    "inventory_history": INVENTORY_HISTORY,
    "product_revisions": PRODUCT_REVISIONS,
    "workbooks": WORKBOOKS,
}


class SchemaError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns declared for ``table``, replacing NaN with null.

    Spark sorts NaN above every number, so a remaining NaN would pass every stock threshold.

    Raises:
        SchemaError: If declared columns are missing. The message lists all of them.
    """
    schema = TABLES[table]
    input_columns = set(df.columns)
    missing_columns = [name for name in schema if name not in input_columns]
    if missing_columns:
        raise SchemaError(
            f"Input '{table}' lacks required columns: {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *[_cast_expr(name, data_type) for name, data_type in schema.items()]
    )


def _cast_expr(name: str, data_type: str) -> str:
    cast_sql = f"CAST({name} AS {data_type})"
    return (
        f"nanvl({cast_sql}, NULL) AS {name}"
        if data_type == "double"
        else f"{cast_sql} AS {name}"
    )
