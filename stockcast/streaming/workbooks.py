"""Exactly-once ingestion of spreadsheet files as they arrive in a landing folder."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcast.concurrency import together
from stockcast.operators.workbook_checks import control_totals
from stockcast.sources import workbook_files, workbooks
from stockcast.sources.batch_tables import BatchTable
from stockcast.sources.file_ledger import FileLedger
from stockcast.sources.files import read_files, repartition_files
from stockcast.sources.schemas import ROW_ORIGIN
from stockcast.storage import materialize_table
from stockcast.streaming.runner import start


class WorkbookLoader:
    """Load workbooks into the three input tables under ``path``, tracking each file in a ledger."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.tables = {
            kind: BatchTable(spark, f"{path}/{kind}", {**ROW_ORIGIN, **schema})
            for kind, schema in workbooks.SHEET_SCHEMAS.items()
        }
        self.files = FileLedger(spark, f"{path}/files")
        self._spark = spark
        self._path = path

    def follow(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        """Append the rows of each new file in ``landing_dir``. Invalid files are only logged.

        A file is new if its path is not in the ledger, regardless of its timestamp. A backlog is
        processed in batches of about ``files_per_batch`` files. Names starting with a dot or an
        underscore mark in-progress uploads, which are ingested once renamed. A file read while
        partially written under its final name is retried when its size changes.
        """

        def ingest_new_files(listing_df: DataFrame, _: int) -> None:
            if (pending_batch_id := self.files.open_batch()) is not None:
                self._load(pending_batch_id)
            new_files_df, num_files = repartition_files(self.files.arrivals(listing_df))
            num_batches = math.ceil(num_files / files_per_batch)
            for batch_index in range(num_batches):
                in_batch = (
                    F.pmod(F.xxhash64("file_path"), F.lit(num_batches)) == batch_index
                )
                self._load(self.files.claim(new_files_df.filter(in_batch)))

        listing_stream_df = workbook_files.stream_folder_listings(
            self._spark, landing_dir
        )
        return start(listing_stream_df, ingest_new_files, self._path, interval)

    def summary(self) -> DataFrame:
        """Return one row per file with its status and control totals from the stored tables."""
        dfs_by_kind = {kind: table.read() for kind, table in self.tables.items()}
        return control_totals(self.files.read(), dfs_by_kind).select(
            "file_path",
            "file_id",
            "sheet_kind",
            "status",
            "row_count",
            "products",
            "quantity",
        )

    def _load(self, batch_id: int) -> None:
        files_df, _ = repartition_files(self.files.claimed(batch_id))
        decoded_df = materialize_table(workbooks.decode_workbooks(read_files(files_df)))
        dfs_by_table = {
            table: workbooks.parse_sheet_rows(decoded_df, kind)
            for kind, table in self.tables.items()
        }
        together(
            *[partial(table.append, df, batch_id) for table, df in dfs_by_table.items()]
        )
        self.files.settle(batch_id, workbooks.get_file_statuses(decoded_df))
