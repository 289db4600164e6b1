"""Crash-safe Parquet tables written in numbered batches.

Each batch is one directory and becomes visible only once its commit marker exists. Writes are
idempotent: replaying a committed batch is a no-op, and a partially written batch stays invisible
and is overwritten on retry. A table supports one writer at a time and any number of readers.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast import storage
from stockcast.sources.schemas import Schema, to_ddl

COMPRESSION = "zstd"

_MAX_BROADCAST_KEY_BYTES = 16 << 20


def hash_buckets(key: Sequence[str], num_buckets: int) -> str:
    """Return a ``PartitionedUpsertTable`` layout that hashes keys into ``num_buckets`` buckets."""
    return f"pmod(xxhash64({', '.join(key)}), {num_buckets})"


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = storage.list_paths(self._spark, f"{self._folder('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch_")) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return storage.exists(self._spark, f"{self._folder(batch_id)}/_SUCCESS")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a batch, unless that batch is already committed."""
        if not self.has(batch_id):
            writer = _cast_to_schema(rows, self._schema).write.mode("overwrite")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(self._folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        ids = self.batches() if batch_ids is None else batch_ids
        return _read(
            self._spark, self._schema, [self._folder(batch_id) for batch_id in ids]
        )

    def _folder(self, batch_id: int | str) -> str:
        return f"{self._path}/batch_{batch_id}"


@dataclass(frozen=True)
class Commit:
    """A snapshot of an upsert table after a batch. ``contents`` is its data file manifest."""

    batch: int | None
    previous: int | None
    contents: Any


class UpsertTable(ABC):
    """A table exposing the latest row per key, stored as batches of changed rows.

    ``notes`` defines extra change metadata columns, which only ``changes`` returns.
    Subclasses define a file layout that lets readers skip irrelevant files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        notes: Schema | None,
        empty: Any,
    ) -> None:
        self._spark = spark
        self._path = path
        self._columns = list(schema)
        self._key = list(key)
        self._values = [name for name in schema if name not in key]
        self._stored = {
            **schema,
            **(notes or {}),
            "deleted": "boolean",
            "batch_id": "bigint",
        }
        self._unwritten = Commit(None, None, empty)

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there are no commits."""
        return self._head().batch

    def batches_after(self, batch_id: int | None) -> list[int]:
        """Return the batch IDs after ``batch_id`` in ascending order, or all IDs for ``None``."""
        newer_batch_ids, _ = self._split_history(
            -math.inf if batch_id is None else batch_id
        )
        return newer_batch_ids[::-1]

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch was already applied. Batch IDs must increase monotonically."""
        last_id = self.last_batch()
        return last_id is not None and batch_id <= last_id

    def pending(self, sequence_col: str, batch_id: int) -> Column:
        """Build a filter for unprocessed rows, where a batch's ID is its last sequence number."""
        seq = F.col(sequence_col)
        last_id = self.last_batch()
        return (
            seq <= batch_id if last_id is None else (seq > last_id) & (seq <= batch_id)
        )

    def upsert(self, rows: DataFrame, batch_id: int, **size_hints: int) -> None:
        """Upsert ``rows`` by key. A row with ``deleted`` set to true is a tombstone for its key.

        ``size_hints`` are subclass-specific hints for the file layout.
        """
        if self.has_applied(batch_id):
            return
        head = self._head()
        contents = self._write(
            self._stamp(rows, batch_id), batch_id, head, **size_hints
        )
        commit = Commit(batch_id, head.batch, contents)
        storage.write_text_atomically(
            self._spark, self._commit_path(batch_id), json.dumps(vars(commit))
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by a batch, with their change metadata and ``deleted`` flag."""
        rows = self._scan([self._folder(batch_id)])
        return rows.filter(F.col("batch_id") == batch_id).drop("batch_id")

    @abstractmethod
    def _write(self, rows: DataFrame, batch_id: int, head: Commit) -> Any:
        """Write the batch's data files and return the updated table manifest."""

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return _read(self._spark, self._stored, paths)

    def _live(self, versions: DataFrame, commit: Commit) -> DataFrame:
        return (
            self._newest(versions, commit).filter("NOT deleted").select(*self._columns)
        )

    def _newest(self, versions: DataFrame, commit: Commit) -> DataFrame:
        if commit.previous is None:
            return versions
        cols = (*self._values, "deleted", "batch_id")
        return versions.groupBy(*self._key).agg(
            *(F.max_by(c, "batch_id").alias(c) for c in cols)
        )

    def _stamp(self, rows: DataFrame, batch_id: int) -> DataFrame:
        deleted = F.col("deleted") if "deleted" in rows.columns else F.lit(False)
        values = {name: F.when(~deleted, F.col(name)) for name in self._values}
        versioned = rows.withColumns(
            {**values, "deleted": deleted, "batch_id": F.lit(batch_id)}
        )
        return _cast_to_schema(versioned, self._stored)

    def _head(self) -> Commit:
        return self._load(
            storage.find_last_path(self._spark, f"{self._path}/commits/[0-9]*")
        )

    def _split_history(self, batch_id: float) -> tuple[list[int], Commit]:
        """Return the batch IDs after ``batch_id``, newest first, and the commit preceding them."""
        newer_batch_ids, commit = [], self._head()
        while commit.batch is not None and commit.batch > batch_id:
            newer_batch_ids.append(commit.batch)
            previous_id = commit.previous
            commit = self._load(
                None if previous_id is None else self._commit_path(previous_id)
            )
        return newer_batch_ids, commit

    def _load(self, path: str | None) -> Commit:
        if path is None:
            return self._unwritten
        return Commit(**json.loads(storage.read_text(self._spark, path)))

    def _commit_path(self, batch_id: int) -> str:
        # The offset makes lexicographic order match numeric order, even for negative batch IDs.
        return f"{self._path}/commits/{batch_id + 2 * 10**19}"

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/changes/batch_{batch_id}"


class PartitionedUpsertTable(UpsertTable):
    """An ``UpsertTable`` partitioned by key, with incremental compaction.

    ``layout`` is a SQL expression that maps a key to its partition ID and is fixed at table
    creation. A partition that spans at least ``max_versions`` batches is compacted into a later
    batch. Each batch compacts at most ``1 / max_versions`` of the partitions (rounded up), which
    staggers compaction when many partitions become eligible at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        layout: str | None = None,
        notes: Schema | None = None,
        max_versions: int = 16,
    ) -> None:
        empty_manifest = {"layout": layout or hash_buckets(key, 16), "parts": {}}
        super().__init__(spark, path, schema, key, notes, empty_manifest)
        self._max_versions = max_versions

    def parts(self) -> list[int]:
        """Return the IDs of the written partitions in ascending order."""
        return sorted(map(int, self._head().contents["parts"]))

    def read(
        self,
        matching: DataFrame | None = None,
        as_of: float = math.inf,
        parts: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the snapshot at batch ``as_of``, filtered by any ``matching`` keys or ``parts``."""
        _, commit = self._split_history(as_of)
        layout = commit.contents["layout"]
        partitions = commit.contents["parts"]
        if matching is None or not partitions:
            return self._live(
                self._open(commit, partitions if parts is None else parts), commit
            )
        keys = matching.select(*self._key)
        key = F.struct(*self._key)
        # An approximate size is enough to choose the join strategy and avoids shuffling the keys.
        key_bytes = F.approx_count_distinct(F.xxhash64(key)) * F.max(
            F.octet_length(F.to_json(key))
        )
        bytes_by_part = dict(keys.groupBy(F.expr(layout)).agg(key_bytes).collect())
        keys = keys.distinct()
        if sum(bytes_by_part.values()) <= _MAX_BROADCAST_KEY_BYTES:
            keys = F.broadcast(keys)
        return self._live(
            self._open(commit, bytes_by_part).join(keys, self._key, "left_semi"), commit
        )

    def _write(self, rows: DataFrame, batch_id: int, head: Commit) -> dict:
        layout = head.contents["layout"]
        part_batches = head.contents["parts"]
        to_compact = [
            part
            for part in part_batches
            if len(part_batches[part]) >= self._max_versions
        ]
        to_compact.sort(key=lambda part: -len(part_batches[part]))
        del to_compact[math.ceil(len(part_batches) / self._max_versions) :]
        compacted = self._newest(self._open(head, to_compact), head).filter(
            "NOT deleted"
        )
        output_rows = rows.unionByName(compacted, allowMissingColumns=True)
        partitioned = output_rows.withColumn("part", F.expr(layout)).hint(
            "rebalance", "part"
        )
        writer = partitioned.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(
            self._folder(batch_id), compression=COMPRESSION
        )

        parts = {
            part: batches
            for part, batches in part_batches.items()
            if part not in to_compact
        }
        for path in storage.list_paths(self._spark, f"{self._folder(batch_id)}/part=*"):
            parts.setdefault(path.rpartition("=")[2], []).append(batch_id)
        return {"layout": layout, "parts": parts}

    def _open(self, commit: Commit, parts: Iterable[int | str]) -> DataFrame:
        return self._scan(
            [
                f"{self._folder(batch_id)}/part={part}"
                for part in parts
                for batch_id in commit.contents["parts"].get(str(part), ())
            ]
        )


def _cast_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    return rows.selectExpr(
        *[f"CAST({col} AS {dtype}) AS {col}" for col, dtype in schema.items()]
    )


def _read(spark: SparkSession, schema: Schema, paths: Sequence[str]) -> DataFrame:
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {col}" for col, dtype in schema.items()
        ]
        # limit(0) marks the relation as empty so the optimizer can eliminate joins and shuffles.
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    return spark.read.schema(to_ddl(schema)).parquet(*paths).select(*schema)
