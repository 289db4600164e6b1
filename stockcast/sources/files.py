"""List and read files by literal path on the executors.

Spark's built-in readers treat paths as globs, ignore names that start with a dot or an underscore,
and skip empty files. Here paths are column values and are interpreted literally, so a million
paths take a single scan, and a nonexistent path still produces a row.

File access uses PyArrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast import storage

# Spark passes all of a task's files to the decoder as one batch, so this bounds its memory usage.
BYTES_PER_TASK = 4 << 20
FILES_PER_TASK = 2000

_BYTES_PER_BATCH = 8 << 20
_TAIL_BYTES = 8 << 10
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*"
_URI_PATTERN = re.compile(f"({_SCHEME}):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Any other error may be transient, so it fails the task and Spark retries.
_OPEN_ERRORS = (FileNotFoundError, NotADirectoryError, PermissionError, pa.ArrowInvalid)


def list_files(manifest: DataFrame) -> DataFrame:
    """Replace each row's ``path`` with the ``file_path``, ``size`` and ``modified`` of its files.

    A directory expands to one row per file, non-recursively. A null or nonexistent path keeps its
    row, with a null size. ``modified`` is in nanoseconds. Other columns pass through.
    """

    def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            paths = enumerate(batch["file_path"].to_pylist())
            entries = [
                (index, *file)
                for index, path in paths
                for file in fs_cache.files_at(path)
            ]
            if entries:
                row_indices, file_paths, sizes, mtimes = zip(*entries, strict=True)
                passthrough = batch.drop_columns("file_path").take(list(row_indices))
                yield pa.record_batch(
                    {
                        **dict(
                            zip(
                                passthrough.column_names,
                                passthrough.columns,
                                strict=True,
                            )
                        ),
                        "file_path": pa.array(file_paths, pa.string()),
                        "size": pa.array(sizes, pa.int64()),
                        "modified": pa.array(mtimes, pa.int64()),
                    }
                )

    path = F.col("path")
    working_dir = storage.get_working_dir(manifest.sparkSession)
    root_uri = working_dir[: _URI_PATTERN.match(working_dir).start(3)]
    prefix = F.when(path.rlike(f"^{_SCHEME}:/"), "").when(
        path.startswith("/"), root_uri
    )
    qualified_path = F.concat(
        prefix.otherwise(f"{working_dir}/"), F.nullif(path, F.lit(""))
    )
    normalized_path = F.regexp_replace(
        F.coalesce(qualified_path, F.lit("")), f"^({_SCHEME}:)///", "$1/"
    )
    resolved_df = manifest.withColumn("file_path", normalized_path).drop("path")
    return resolved_df.mapInArrow(
        expand_paths, f"{resolved_df.schema.toDDL()}, size bigint, modified bigint"
    )


def repartition_files(files: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a listing, repartition it by file count and size, and return it with the file count.

    Checkpointing ensures that a retried task sees the same files, even if the directory has changed.
    """
    checkpointed_df, metrics = storage.materialize_with_metrics(
        files, count=F.count("*"), size=F.sum("size")
    )
    required_tasks = max(
        (metrics["size"] or 0) / BYTES_PER_TASK, metrics["count"] / FILES_PER_TASK
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df.repartition(
            max(math.ceil(required_tasks), min(metrics["count"], parallelism), 1)
        ),
        metrics["count"],
    )


def read_files(files: DataFrame) -> DataFrame:
    """Add the content of each ``file_path`` as ``file_bytes``, or null if it cannot be opened."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                contents.append(fs_cache.read(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    rows = batch[end - len(contents) : end]
                    yield rows.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(read_batches, f"{files.schema.toDDL()}, file_bytes binary")


def with_fingerprints(files: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column that detects overwritten workbooks without a full read.

    It combines size, modification time and a hash of the trailing bytes. A workbook is a zip
    archive, which ends with the checksums of all its parts, so even an edit that preserves both
    size and modification time is detected.
    """

    @F.arrow_udf("string")
    def hash_tails(paths: pa.Array) -> pa.Array:
        fs_cache = _FileSystemCache()
        tails = (
            fs_cache.read(path, last=_TAIL_BYTES) or b"" for path in paths.to_pylist()
        )
        return pa.array(
            [hashlib.sha256(tail).hexdigest()[:16] for tail in tails], pa.string()
        )

    fingerprint = F.concat_ws(":", "size", "modified", hash_tails("file_path"))
    return files.withColumn("fingerprint", fingerprint)


class _FileSystemCache:
    """Per-task cache of filesystem connections. Only a path's scheme and host are interpreted."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def files_at(self, path: str) -> list[tuple[str, int | None, int | None]]:
        try:
            filesystem, fs_path = self._locate(path)
            info = filesystem.get_file_info(fs_path)
            if info.type != fs.FileType.Directory:
                return [(path, info.size, info.mtime_ns)]
            children = filesystem.get_file_info(fs.FileSelector(fs_path))
        except _OPEN_ERRORS:
            return [(path, None, None)]
        files = [info for info in children if info.type != fs.FileType.Directory]
        return [
            (f"{path.rstrip('/')}/{f.base_name}", f.size, f.mtime_ns) for f in files
        ]

    def read(self, path: str, last: int | None = None) -> bytes | None:
        try:
            filesystem, fs_path = self._locate(path)
            with filesystem.open_input_file(fs_path) as file:
                file.seek(0 if last is None else max(file.size() - last, 0))
                return file.read()
        except _OPEN_ERRORS:
            return None

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if not (uri_match := _URI_PATTERN.match(path)):
            raise FileNotFoundError(path)
        scheme, host, uri_path = uri_match.groups("")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        if root_uri not in self._connected:
            self._connected[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._connected[root_uri]
        return filesystem, base_path.rstrip("/") + uri_path
