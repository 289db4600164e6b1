"""Large worksheets are decoded without keeping all rows in memory as Python objects."""

import pyarrow as pa

from stockcast.sources import workbooks
from tests.memory import measure_peak_megabytes
from tests.spreadsheets import build_workbook


def decode(num_rows):
    """Decode a generated sheet and return the table and peak memory in MB, excluding file size."""
    headers = list(workbooks.SHEET_SCHEMAS["inventory"])
    content = build_workbook(
        [headers, *([1000 + n] * len(headers) for n in range(num_rows))]
    )
    file_record = {
        "file_path": "a.xlsx",
        "file_id": 1,
        "sheet_kind": "inventory",
        "file_bytes": content,
    }
    batches = workbooks._decode_batches(
        iter([pa.RecordBatch.from_pylist([file_record])])
    )
    table, peak_mb = measure_peak_megabytes(lambda: pa.Table.from_batches(batches))
    return table, peak_mb - len(content) / 1e6


def test_peak_python_memory_does_not_grow_with_row_count():
    decode(1)
    (_, small_peak_mb), (table, large_peak_mb) = decode(12_000), decode(36_001)
    assert large_peak_mb < 1.2 * small_peak_mb
    status_row, *rows = table.to_pylist()
    assert status_row["status"] == workbooks.OK and status_row["inventory"] is None
    assert [
        (r["file_id"], r["sheet_row"], r["inventory"][0]["value"]) for r in rows
    ] == [(1, n + 2, str(1000 + n)) for n in range(36_001)]
