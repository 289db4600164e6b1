"""Tests that sales synced from a workbook folder match a SQL query over the current files."""

import os
import time
from datetime import datetime, timedelta

import pytest

from stockcast.operators.workbook_sync import WorkbookSync
from stockcast.plans.sql import statement
from tests import tables
from tests.compare import assert_same_rows, query, collect_records
from tests.spreadsheets import RawCell, build_workbook
from tests.tables import wednesday
from tests.test_workbooks import MOVE_HEADERS


class WorkbookSyncHarness:
    """Manage an input folder and the store it syncs to.

    Each movement is a tuple of (order, product, customer, quantity, weeks ago).
    """

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.moves = {}
        (root / "in").mkdir()

    def path(self, file_id):
        return self.root / "in" / f"_{file_id} [v1]*"

    def put(self, file_id, *movements, dated=None):
        def to_cell(value):
            if isinstance(value, datetime):
                return (value - datetime(1899, 12, 30)) / timedelta(days=1)
            return RawCell("n", "<v>1E999</v>") if value == float("inf") else value

        rows = [
            (1, so, product_id, 1, customer_id, qty, wednesday(weeks_ago))
            for so, product_id, customer_id, qty, weeks_ago in movements
        ]
        self.moves[file_id] = rows
        self.path(file_id).write_bytes(
            build_workbook([MOVE_HEADERS, *([*map(to_cell, r)] for r in rows)])
        )
        os.utime(self.path(file_id), (0, dated or time.time()))

    def withdraw(self, file_id):
        del self.moves[file_id]
        self.path(file_id).unlink()

    def sync(self):
        return WorkbookSync(self.spark, str(self.root / "store"))

    def run_and_check(self):
        changed_file_count = self.sync().run(str(self.root / "in"))
        rows = [row for _, file_rows in sorted(self.moves.items()) for row in file_rows]
        movements = [(src_row, *row) for src_row, row in enumerate(rows)]
        data_dir = tables.write(self.root / "tables", movements=movements)
        sales = self.sync().sales
        assert_same_rows(
            collect_records(sales.weekly_sales()),
            query(statement("weekly_sales"), data_dir),
        )
        assert sales.lines.read().count() == len({row[1:3] for row in rows})
        return changed_file_count

    def ledger(self):
        files = self.sync().files.read().collect()
        return {row.file_id: (row.status, row.batch_no) for row in files}


def test_sync_handles_late_modified_and_deleted_files(spark, tmp_path):
    harness = WorkbookSyncHarness(spark, tmp_path)
    year_ago = int(time.time()) - 366 * 86400
    assert harness.run_and_check() == 0
    harness.put(10, ("A", 1, 100, 5.3, 3), ("B", 1, 100, 2.0, 3), ("C", 2, 100, 5.0, 3))
    harness.put(11, ("A", 1, 100, 7501234567890.0, 1), ("D", 2, 100, float("inf"), 3))
    harness.put(12, ("E", 3, 100, 4.0, 0), dated=year_ago)
    harness.path(13).write_bytes(b"")
    assert harness.run_and_check() == 4
    assert harness.ledger() == {
        10: ("ok", 0),
        11: ("ok", 0),
        12: ("ok", 0),
        13: ("unreadable", 0),
    }

    # The late-arriving file sorts first, so it determines the customer of order B.
    harness.put(9, ("B", 1, 200, 1.0, 4), dated=year_ago)
    harness.withdraw(11)
    # This edit changes neither the file size nor the modification time.
    harness.put(12, ("F", 3, 100, 6.0, 0), dated=year_ago)
    harness.put(13, ("G", 4, 100, 1.0, 0))
    assert harness.run_and_check() == 4
    assert harness.ledger() == {10: ("ok", 0), 11: ("withdrawn", 1)} | dict.fromkeys(
        (9, 12, 13), ("ok", 1)
    )

    stored_paths = set(tmp_path.glob("store/**/*"))
    assert (
        harness.run_and_check() == 0
        and set(tmp_path.glob("store/**/*")) == stored_paths
    )


@pytest.mark.parametrize("table", ["lines", "weekly"])
def test_file_deleted_after_interrupted_run_leaves_no_stale_rows(
    spark, tmp_path, table
):
    harness = WorkbookSyncHarness(spark, tmp_path)
    harness.put(1, ("A", 1, 100, 1.0, 2))
    harness.put(2, ("A", 1, 100, 2.0, 0), ("B", 2, 100, 4.0, 0))
    interrupted_sync = harness.sync()
    getattr(interrupted_sync.sales, table).upsert = tables.stop
    with pytest.raises(InterruptedError):
        interrupted_sync.run(str(tmp_path / "in"))
    harness.withdraw(2)
    assert harness.run_and_check() == 2
