"""A range-partitioned upsert table that uses per-file key bounds to skip files on lookup.

This suits sequential keys such as order numbers. A week of movements then touches only the newest
files of each sequence and a few older ones, whereas hash partitioning would touch every file.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.ordering import running_totals
from stockcast.sources.batch_tables import COMPRESSION, Commit, UpsertTable
from stockcast.sources.schemas import Schema
from stockcast.storage import create_local_dataframe, materialize_table_with_metrics

# Target number of files per table, subject to the rows-per-file bounds below.
# The upper bound exists because a task merges and sorts a file's rows in memory.
_FILES = 128
_MIN_ROWS_PER_FILE = 256
_MAX_ROWS_PER_FILE = 500_000


class _FileRange(NamedTuple):
    """Index entry for a data file, with the min and max values of the first key column."""

    rows: int
    batch: int
    name: str
    low: str
    high: str


class SortedTable(UpsertTable):
    """An ``UpsertTable`` sorted by key. The first key column must be a non-null string.

    Each commit stores the index, with one entry per file, like the listing of any Parquet table.
    Late-arriving keys produce files with wide, overlapping ranges, and small batches produce small
    files. Once ``max_pile`` of either accumulate, the next batch compacts them. Compaction is capped
    at ``max_pile`` full files' worth of rows, so no batch rewrites the whole table.

    ``upsert`` materializes its rows to count them, and then repartitions them by range. Pass
    ``expected_rows`` to skip both steps for rows that are already partitioned by ``by_range``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        notes: Schema | None = None,
        max_pile: int = 8,
    ) -> None:
        super().__init__(spark, path, schema, key, notes, empty=[])
        self._max_pile = max_pile

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on the key columns it contains."""
        head = self._head()
        ranges = [_FileRange(*entry) for entry in head.contents]
        if matching is None or not ranges:
            return self._live(self._open(ranges), head)
        keys = matching.select(
            *(name for name in self._key if name in matching.columns)
        )
        rows = self._open(self._touched(ranges, keys)).join(
            keys, keys.columns, "left_semi"
        )
        return self._live(rows, head)

    def rows_written(self, batch_id: int) -> int:
        """Return the row count of a batch's still-active files, using only the index."""
        ranges = (_FileRange(*entry) for entry in self._head().contents)
        return sum(entry.rows for entry in ranges if entry.batch == batch_id)

    def by_range(self, rows: DataFrame, expected_rows: int) -> DataFrame:
        """Range-partition rows by key for writing. Grouping by key then needs no extra shuffle."""
        ranges = [_FileRange(*entry) for entry in self._head().contents]
        return self._cut(rows, expected_rows, _rows_per_file(ranges, expected_rows))

    def _write(
        self,
        rows: DataFrame,
        batch_id: int,
        head: Commit,
        expected_rows: int | None = None,
    ) -> list[_FileRange]:
        ranges = [_FileRange(*entry) for entry in head.contents]
        batch_dir = self._folder(batch_id)
        if expected_rows is None:
            # Range partitioning reads its input twice, the first time to sample it.
            staged_df, metrics = materialize_table_with_metrics(
                rows, count=F.count("*")
            )
            rows = self.by_range(staged_df, metrics["count"])
            expected_rows = metrics["count"]
        rows_per_file = _rows_per_file(ranges, expected_rows)
        if files_to_compact := self._due_for_merging(ranges, rows_per_file):
            # Keep tombstones, since a retained file may still contain the rows they delete.
            compacted_df = self._newest(self._open(files_to_compact), head)
            compacted_count = sum(e.rows for e in files_to_compact)
            if expected_rows <= self._max_pile * rows_per_file:
                # Sort a small batch in with the compacted rows to avoid new small or overlapping files.
                expected_rows += compacted_count
                rows = self._cut(
                    rows.unionByName(compacted_df, True), expected_rows, rows_per_file
                )
            else:
                rows = rows.unionByName(
                    self._cut(compacted_df, compacted_count, rows_per_file), True
                )
        self._write_ranges(rows, expected_rows, rows_per_file, batch_dir)
        stat_exprs = F.count("*"), F.min(self._key[0]), F.max(self._key[0])
        new_file_stats = (
            self._scan([batch_dir])
            .groupBy("_metadata.file_name")
            .agg(*stat_exprs)
            .collect()
        )
        retained_files = sorted(set(ranges) - set(files_to_compact))
        return retained_files + [
            _FileRange(row_count, batch_id, name, low, high)
            for name, row_count, low, high in new_file_stats
        ]

    def _tasks(self, row_count: int, rows_per_file: int) -> int:
        file_count = math.ceil(row_count / rows_per_file)
        parallelism = self._spark.sparkContext.defaultParallelism
        return (
            min(file_count, max(parallelism, math.ceil(row_count / _MAX_ROWS_PER_FILE)))
            or 1
        )

    def _cut(self, rows: DataFrame, row_count: int, rows_per_file: int) -> DataFrame:
        return rows.repartitionByRange(
            self._tasks(row_count, rows_per_file), *self._key
        )

    def _write_ranges(
        self, rows: DataFrame, row_count: int, rows_per_file: int, batch_dir: str
    ) -> None:
        """Write one sorted file per partition, or several when the target file size is smaller."""
        should_split = self._tasks(row_count, rows_per_file) * rows_per_file < row_count
        sorted_df = rows.sortWithinPartitions(*self._key)
        writer = sorted_df.write.option(
            "maxRecordsPerFile", rows_per_file if should_split else 0
        )
        writer.mode("overwrite").parquet(batch_dir, compression=COMPRESSION)

    def _touched(self, ranges: list[_FileRange], keys: DataFrame) -> list[_FileRange]:
        """Prune the index to files whose range contains a lookup key. Small indexes are not pruned.

        Keys and range bounds are sorted together. A range contains a key if more keys precede its
        upper bound than its lower bound. This avoids broadcasting either side or comparing each key
        with every file.
        """
        if len(ranges) <= self._max_pile:
            return ranges
        bounds = create_local_dataframe(
            self._spark,
            value=[entry.low for entry in ranges] + [entry.high for entry in ranges],
            side=[-1] * len(ranges) + [1] * len(ranges),
            entry=[*range(len(ranges))] * 2,
        )
        lookup_keys = keys.select(self._key[0], F.lit(0), F.lit(None)).distinct()
        is_key = (F.col("side") == 0).cast("int")
        running_counts = running_totals(
            bounds.union(lookup_keys), ["value", "side"], {"keys": is_key}
        ).dropna()
        keys_per_file = running_counts.groupBy("entry").agg(
            F.sum(F.col("side") * F.col("keys")).alias("keys")
        )
        return [
            ranges[row.entry]
            for row in keys_per_file.filter(F.col("keys") > 0).collect()
        ]

    def _due_for_merging(
        self, ranges: list[_FileRange], rows_per_file: int
    ) -> list[_FileRange]:
        """Select small files and those covering the most overlapped key to compact, in key order."""
        multi_key_ranges = [entry for entry in ranges if entry.low < entry.high]
        lows = sorted(entry.low for entry in multi_key_ranges)
        highs = sorted(entry.high for entry in multi_key_ranges)
        max_overlap_key = max(
            lows,
            key=lambda k: bisect_right(lows, k) - bisect_left(highs, k),
            default="",
        )
        file_groups = (
            [
                entry
                for entry in multi_key_ranges
                if entry.low <= max_overlap_key <= entry.high
            ],
            [entry for entry in ranges if entry.rows < rows_per_file / 4],
        )
        candidates = {
            entry
            for group in file_groups
            if len(group) >= self._max_pile
            for entry in group
        }
        sorted_candidates = sorted(candidates, key=lambda entry: (entry.low, entry))
        cumulative_rows = list(accumulate(entry.rows for entry in sorted_candidates))
        return sorted_candidates[
            : bisect_right(cumulative_rows, self._max_pile * rows_per_file)
        ]

    def _open(self, ranges: list[_FileRange]) -> DataFrame:
        return self._scan(
            [f"{self._folder(entry.batch)}/{entry.name}" for entry in ranges]
        )


def _rows_per_file(ranges: list[_FileRange], new_row_count: int) -> int:
    target_rows = (new_row_count + sum(entry.rows for entry in ranges)) // _FILES
    return min(max(target_rows, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE)
