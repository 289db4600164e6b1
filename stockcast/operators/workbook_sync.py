"""Incrementally sync stored sales as movement workbooks are added, modified or deleted.

Each file's movements are stored as one partial aggregate per order line, in two sort orders. The
copy sorted by file identifies the lines affected by a modified or deleted file. The copy sorted by
line is used to rebuild those lines from the remaining parts, without reading any other workbook or
subtracting old values.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.sales import (
    FIRST_VALUES,
    LINE_KEY,
    combine_line_parts,
    to_line_parts,
)
from stockcast.operators.sales_store import STORED_LINE_SCHEMA, SalesStore
from stockcast.sources import workbook_files, workbooks
from stockcast.sources.file_ledger import FileLedger
from stockcast.sources.files import read_files, repartition_files, with_fingerprints
from stockcast.sources.sorted_tables import SortedTable
from stockcast.storage import materialize_table

logger = logging.getLogger(__name__)

_SHEET_KIND = "movements"
_LINE_PART_SCHEMA = {
    "file_path": "string",
    **{n: t for n, t in STORED_LINE_SCHEMA.items() if n != "week_start"},
}
_SOURCE_ROW_COLUMNS = [f"{name}_row" for name in FIRST_VALUES]


class WorkbookSync:
    """Maintain the ``files`` ledger and the ``sales`` derived from those files under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = FileLedger(spark, f"{path}/files")
        self.sales = SalesStore(spark, path)
        self._by_file = SortedTable(
            spark, f"{path}/parts_by_file", _LINE_PART_SCHEMA, ("file_path", *LINE_KEY)
        )
        self._by_line = SortedTable(
            spark, f"{path}/parts_by_line", _LINE_PART_SCHEMA, (*LINE_KEY, "file_path")
        )
        self._spark = spark

    def run(self, input_dir: str) -> int:
        """Sync the store with ``input_dir`` and return the number of changed files.

        Every file is parsed as a movements sheet. Invalid files produce no rows, and the ledger
        records the reason. Nothing is written if no files changed. Files from an interrupted run
        stay pending, and the next run processes them in their current state.
        """
        listed_files, _ = repartition_files(
            workbook_files.list_folder(self._spark, input_dir)
        )
        current_files = with_fingerprints(
            listed_files.withColumn("sheet_kind", F.lit(_SHEET_KIND))
        )
        changed_files, changed_count = repartition_files(
            self.files.differences(current_files)
        )
        logger.info("%d files are new, overwritten or withdrawn", changed_count)
        if changed_count:
            batch_id = self.files.claim(changed_files)
            file_contents = read_files(changed_files.filter(F.isnotnull("size")))
            decoded = materialize_table(workbooks.decode_workbooks(file_contents))
            self._pass_on()
            self._by_file.upsert(self._replaced_parts(changed_files, decoded), batch_id)
            self._pass_on()
            self.files.settle(batch_id, workbooks.get_file_statuses(decoded))
        return changed_count

    def _replaced_parts(
        self, changed_files: DataFrame, decoded: DataFrame
    ) -> DataFrame:
        """Return the changed files' current partial lines, plus tombstones for removed ones."""
        movements = workbooks.parse_sheet_rows(decoded, _SHEET_KIND).withColumnRenamed(
            "sheet_row", "src_row"
        )
        new_parts = combine_line_parts(
            to_line_parts(movements, "file_path"), within=["file_path"]
        )
        join_keys = ["file_path", *LINE_KEY]
        existing_keys = self._by_file.read(
            matching=changed_files.select("file_path")
        ).select(*join_keys)
        return new_parts.join(existing_keys, join_keys, "full").withColumn(
            "deleted", F.isnull("moves")
        )

    def _pass_on(self) -> None:
        """Propagate the latest batch to any downstream tables that have not yet applied it."""
        batch_id = self._by_file.last_batch()
        if batch_id is None:
            return
        changes = self._by_file.changes(batch_id)
        self._by_line.upsert(changes, batch_id)
        if not self.sales.lines.has_applied(batch_id):
            self.sales.replace_lines(
                self._rebuilt_lines(changes.select(*LINE_KEY)), batch_id
            )
        self.sales.update_weeks()

    def _rebuilt_lines(self, affected_keys: DataFrame) -> DataFrame:
        def build_global_sort_key(row_col: str) -> Column:
            return F.when(F.isnotnull(row_col), F.struct("file_place", row_col))

        parts = (
            self._by_line.read(matching=affected_keys)
            .withColumn("file_place", workbook_files.file_sort_key(F.col("file_path")))
            .withColumns(
                {
                    row_col: build_global_sort_key(row_col)
                    for row_col in _SOURCE_ROW_COLUMNS
                }
            )
        )
        lines = combine_line_parts(parts).withColumns(
            dict.fromkeys(_SOURCE_ROW_COLUMNS, F.lit(None))
        )
        rebuilt_lines = affected_keys.distinct().join(lines, list(LINE_KEY), "left")
        return materialize_table(rebuilt_lines.withColumn("deleted", F.isnull("moves")))
