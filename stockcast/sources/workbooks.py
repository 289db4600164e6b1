"""Decode workbook files into input tables.

Workbooks are not splittable, so the file is the unit of parallelism. Executors extract the raw
cells from each file, and Spark expressions cast them to typed columns.
"""

from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockcast.sources import xlsx
from stockcast.sources.schemas import INVENTORY, MOVEMENTS, PRODUCTS, ROW_ORIGIN, Schema

OK = "ok"
UNKNOWN_KIND = "unknown_kind"
NOT_FOUND = "not_found"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"

SHEET_SCHEMAS: Mapping[str, Schema] = {
    "products": PRODUCTS,
    "movements": {
        name: data_type for name, data_type in MOVEMENTS.items() if name != "src_row"
    },
    "inventory": INVENTORY,
}
FILE_STATUS_SCHEMA: Schema = {
    "file_path": "string",
    "file_id": "bigint",
    "sheet_kind": "string",
    "sha256": "string",
    "status": "string",
    "missing_headers": "string",
}

# Columns whose sheet header differs from their name.
HEADER_OVERRIDES = {"move_date": "date"}
# Cell values that are read as null.
NULL_STRINGS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_CELLS_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_DECODED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_id": pa.int64(),
        "sheet_kind": pa.string(),
        "sha256": pa.string(),
        "status": pa.string(),
        "missing_headers": pa.string(),
        "uses_1904": pa.bool_(),
        "sheet_row": pa.int32(),
        **dict.fromkeys(SHEET_SCHEMAS, _CELLS_TYPE),
    }
)
_ROWS_PER_BATCH = 2_000
# The valid timestamp range (years 1 to 9999), in seconds since 1899-12-30.
_FIRST_SECOND = -693_593 * 86_400
_LAST_SECOND = 2_958_466 * 86_400 - 1
_EPOCH_1904_OFFSET_DAYS = 1462


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode workbooks into a status row per file and a row of cells per sheet row of a valid file.

    Materialize the result, then read it with ``parse_sheet_rows`` and ``get_file_statuses``. Each
    sheet kind stores its cells in a separate column, so readers can prune the others.
    """
    digest = F.sha2("file_bytes", 256).alias("sha256")
    files = workbooks.select("file_path", "file_id", "sheet_kind", "file_bytes", digest)
    return files.mapInArrow(_decode_batches, from_arrow_schema(_DECODED_SCHEMA))


def get_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file, with its content hash, status and any missing headers."""
    return decoded_df.where(F.isnotnull("status")).select(*FILE_STATUS_SCHEMA)


def parse_sheet_rows(decoded_df: DataFrame, sheet_kind: str) -> DataFrame:
    """Return typed rows from all valid files of ``sheet_kind``, with their source file and row."""
    column_exprs = [
        f"{_CELL_SQL_BUILDERS[data_type](f'{sheet_kind}[{index}]')} AS {name}"
        for index, (name, data_type) in enumerate(SHEET_SCHEMAS[sheet_kind].items())
    ]
    typed_df = decoded_df.where(F.isnotnull(sheet_kind)).selectExpr(
        *ROW_ORIGIN, *column_exprs
    )
    return typed_df.dropna(how="all", subset=list(SHEET_SCHEMAS[sheet_kind]))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode files, holding only one file's bytes and one batch of its rows as Python objects."""
    for batch in batches:
        for index in range(len(batch)):
            yield from _decode_file(batch.slice(index, 1).to_pylist()[0])


def _decode_file(file_record: dict) -> Iterator[pa.RecordBatch]:
    content = file_record.pop("file_bytes")
    sheet_kind = file_record["sheet_kind"]
    if sheet_kind not in SHEET_SCHEMAS:
        yield _build_decoded_batch(1, **file_record, status=UNKNOWN_KIND)
        return
    if content is None:
        yield _build_decoded_batch(1, **file_record, status=NOT_FOUND)
        return
    headers = [HEADER_OVERRIDES.get(name, name) for name in SHEET_SCHEMAS[sheet_kind]]
    try:
        sheet = xlsx.read_first_sheet(content, headers, _pack_rows)
    except xlsx.UnreadableWorkbookError:
        yield _build_decoded_batch(1, **file_record, status=UNREADABLE)
        return
    if sheet.missing:
        missing_headers = ",".join(sorted(sheet.missing))
        yield _build_decoded_batch(
            1, **file_record, status=MISSING_COLUMNS, missing_headers=missing_headers
        )
        return
    yield _build_decoded_batch(1, **file_record, status=OK)
    lineage = {name: file_record[name] for name in ("file_path", "file_id")}
    for row_numbers, cells in sheet.rows:
        columns = {
            "uses_1904": sheet.uses_1904,
            "sheet_row": row_numbers,
            sheet_kind: cells,
        }
        yield _build_decoded_batch(len(row_numbers), **lineage, **columns)


def _pack_rows(rows: Iterator[xlsx.Row]) -> list[tuple[pa.Array, pa.Array]]:
    """Buffer rows until the whole file is validated, using Arrow arrays to save memory."""
    packed_chunks = []
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        row_numbers, cells = zip(*chunk, strict=True)
        packed_chunks.append(
            (pa.array(row_numbers, pa.int32()), pa.array(cells, _CELLS_TYPE))
        )
    return packed_chunks


def _build_decoded_batch(count: int, **columns: object) -> pa.RecordBatch:
    """Build a batch of ``count`` rows from arrays and repeated scalars. Omitted columns are null."""

    def build_array(field: pa.Field) -> pa.Array:
        if (value := columns.get(field.name)) is None:
            return pa.nulls(count, field.type)
        is_array = isinstance(value, pa.Array)
        return value if is_array else pa.repeat(pa.scalar(value, field.type), count)

    return pa.record_batch(
        list(map(build_array, _DECODED_SCHEMA)), schema=_DECODED_SCHEMA
    )


def _string_sql(cell: str) -> str:
    return f"IF({cell}.value IN {NULL_STRINGS}, NULL, {cell}.value)"


def _number_sql(cell: str, sql_type: str) -> str:
    is_number = f"{cell}.kind = '{xlsx.NUMBER}' OR {cell}.value RLIKE r'{_PLAIN_DECIMAL_PATTERN}'"
    return f"IF({is_number}, try_cast({cell}.value AS {sql_type}), NULL)"


def _double_sql(cell: str) -> str:
    return f"nanvl({_number_sql(cell, 'double')}, NULL)"


def _bigint_sql(cell: str) -> str:
    # Cast via decimal, since double would lose precision for IDs above 2**53.
    decimal_sql = _number_sql(cell, "decimal(38, 18)")
    decimal_to_bigint = f"IF({decimal_sql} = floor({decimal_sql}), try_cast({decimal_sql} AS bigint), NULL)"
    return f"coalesce({_number_sql(cell, 'bigint')}, {decimal_to_bigint})"


def _timestamp_sql(cell: str) -> str:
    serial = f"try_cast({cell}.value AS double)"
    # Excel's 1900 date system includes a nonexistent 29 February 1900, so earlier dates are a day off.
    offset_days = f"IF(uses_1904, {_EPOCH_1904_OFFSET_DAYS}, int({serial} >= 1 AND {serial} < 60))"
    seconds = f"rint(({serial} + {offset_days}) * 86400)"
    return f"""CASE
        WHEN {cell}.kind = '{xlsx.ISO_DATE}' THEN try_cast({cell}.value AS timestamp_ntz)
        WHEN {cell}.kind = '{xlsx.NUMBER}' AND {seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
        THEN TIMESTAMP_NTZ '1899-12-30' + make_dt_interval(0, 0, 0, bigint({seconds}))
    END"""


# Maps each data type to the function that builds the SQL to cast a cell to it.
_CELL_SQL_BUILDERS = {
    "string": _string_sql,
    "double": _double_sql,
    "bigint": _bigint_sql,
    "timestamp_ntz": _timestamp_sql,
}
