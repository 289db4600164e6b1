"""Persistent ledger of the files a job has ingested. It never filters or orders by file timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.sources.batch_tables import PartitionedUpsertTable, hash_buckets
from stockcast.sources.workbooks import FILE_STATUS_SCHEMA, OK

PENDING = "pending"
WITHDRAWN = "withdrawn"

_IDENTITY_COLUMNS = ("file_path", "file_id", "sheet_kind")
_ENTRY_SCHEMA = {
    **FILE_STATUS_SCHEMA,
    "size": "bigint",
    "fingerprint": "string",
    "batch_no": "bigint",
}


class FileLedger:
    """Tracks each file's status and the batch that processed it, with one row per path.

    A batch claims its files as pending, processes them, and then commits their final statuses.
    After an interruption, the claim identifies exactly which files may be partially loaded. The
    ledger is joined with file listings on the executors, so no single process holds a file list.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_columns = ["file_path"]
        self._entries = PartitionedUpsertTable(
            spark, path, _ENTRY_SCHEMA, key_columns, hash_buckets(key_columns, 4)
        )

    def read(self) -> DataFrame:
        """Return the ledger entry for every file seen so far."""
        return self._entries.read()

    def arrivals(self, listing: DataFrame) -> DataFrame:
        """Return listed files that are not in the ledger, or were rejected and have changed size."""
        known_files = self.read().selectExpr(
            "file_path AS known_path", "size AS known_size", "status"
        )
        is_processed = F.expr(
            f"file_path = known_path AND (status = '{OK}' OR size = known_size)"
        )
        return listing.join(known_files, is_processed, "left_anti")

    def differences(self, listing: DataFrame) -> DataFrame:
        """Return files that are new, overwritten, still pending or withdrawn (null ``size``).

        ``listing`` must have a ``fingerprint`` column.
        """
        active_entries = self.read().filter(F.col("status") != WITHDRAWN)
        known_files = active_entries.select("file_path", F.struct("*").alias("known"))
        is_unchanged = F.col("fingerprint").eqNullSafe(F.col("known.fingerprint"))
        return (
            listing.join(known_files, "file_path", "full")
            .filter(~is_unchanged | (F.col("known.status") == PENDING))
            .withColumns(
                {name: F.coalesce(name, f"known.{name}") for name in _IDENTITY_COLUMNS}
            )
            .drop("known")
        )

    def open_batch(self) -> int | None:
        """Return the latest batch number if that batch is still pending, otherwise ``None``."""
        last_commit_id = self._entries.last_batch()
        return (
            None
            if last_commit_id is None or last_commit_id % 2
            else last_commit_id // 2
        )

    def claim(self, files: DataFrame) -> int:
        """Record ``files`` as pending in a new batch, and return its number."""
        last_commit_id = self._entries.last_batch()
        batch_no = 0 if last_commit_id is None else last_commit_id // 2 + 1
        null_columns = {
            name: F.lit(None) for name in _ENTRY_SCHEMA if name not in files.columns
        }
        claim_columns = {"status": F.lit(PENDING), "batch_no": F.lit(batch_no)}
        self._entries.upsert(
            files.withColumns({**null_columns, **claim_columns}), 2 * batch_no
        )
        return batch_no

    def claimed(self, batch_no: int) -> DataFrame:
        """Return the files claimed by a batch, with their metadata at listing time."""
        return self._entries.changes(2 * batch_no).select(
            *_IDENTITY_COLUMNS, "size", "fingerprint"
        )

    def settle(self, batch_no: int, statuses: DataFrame) -> None:
        """Commit a batch, marking claimed files that are missing from ``statuses`` as withdrawn."""
        results = self.claimed(batch_no).join(statuses, list(_IDENTITY_COLUMNS), "left")
        entries = results.fillna(WITHDRAWN, "status").withColumn(
            "batch_no", F.lit(batch_no)
        )
        self._entries.upsert(entries, 2 * batch_no + 1)
