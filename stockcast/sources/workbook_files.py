"""Discover workbook files and load them as rows of ``file_path, file_id, sheet_kind, file_bytes``.

A file is identified by its literal path, and every input file produces a row. Its sheet kind is
specified by the caller or inferred from its name, which must then contain the English or Spanish
word for exactly one kind (case-insensitive): ``movements_00102.xlsx``, ``BD Movimientos.xlsx``.

Files are ordered by ``file_id``, then by the number in their name, then by the name itself.
Directory listing is not recursive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast import storage
from stockcast.operators.ordering import running_totals
from stockcast.sources import xlsx
from stockcast.sources.files import list_files, read_files, repartition_files
from stockcast.sources.schemas import to_ddl
from stockcast.sources.tables import read_table

# The Spanish word for each kind of sheet, as used in file names.
SPANISH_KINDS = {
    "products": "productos",
    "movements": "movimientos",
    "inventory": "inventario",
}

# A manifest lists files or directories, each with its sheet kind and sort position.
MANIFEST_SCHEMA = {"file_id": "bigint", "sheet_kind": "string", "path": "string"}


def read_workbooks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``workbooks`` table of binary files, partitioned across all cores for decoding."""
    workbooks = read_table(spark, data_dir, "workbooks").select(
        F.concat_ws("/", "file_id", "file_name").alias("file_path"),
        "file_id",
        "sheet_kind",
        "file_bytes",
    )
    parallelism = spark.sparkContext.defaultParallelism
    if workbooks.rdd.getNumPartitions() >= parallelism:
        return workbooks
    return workbooks.repartition(parallelism, "file_id")


def scan_workbooks(
    spark: SparkSession, directory: str, sheet_kind: str | None = None
) -> DataFrame:
    """Read the files in ``directory``, inferring sheet kind and ``file_id`` from their names.

    If ``sheet_kind`` is given, files recognised as another kind are skipped without being read.
    """
    excluded_kinds = [kind for kind in SPANISH_KINDS if sheet_kind not in (None, kind)]
    files, _ = repartition_files(
        list_folder(spark, directory).filter(~F.col("sheet_kind").isin(excluded_kinds))
    )
    return read_files(files)


def read_workbooks(
    spark: SparkSession, sources: DataFrame | Sequence[tuple[str, str]]
) -> DataFrame:
    """Read the files listed in a ``MANIFEST_SCHEMA`` DataFrame, regardless of their names.

    Also accepts a list of ``(kind, path)`` tuples, using the list index as ``file_id``. A
    nonexistent path produces a row with null ``file_bytes``.
    """
    if not isinstance(sources, DataFrame):
        if not sources:
            raise ValueError("Name at least one file or folder of workbooks")
        rows = [(file_id, *source) for file_id, source in enumerate(sources)]
        sources = spark.createDataFrame(rows, to_ddl(MANIFEST_SCHEMA))
    manifest = sources.select(
        *(F.col(name).cast(data_type) for name, data_type in MANIFEST_SCHEMA.items())
    )
    parallelism = spark.sparkContext.defaultParallelism
    files, _ = repartition_files(
        list_files(manifest.fillna(0, "file_id").repartition(parallelism))
    )
    return read_files(files)


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List files without reading them, inferring sheet kind and ``file_id`` from their names.

    Raises:
        FileNotFoundError: If ``directory`` does not exist, so it is not mistaken for an empty one.
    """
    return _list_folder_per_row(spark.range(1, numPartitions=1), directory)


def stream_folder_listings(spark: SparkSession, directory: str) -> DataFrame:
    """Stream one ``list_folder`` result per micro-batch, excluding ``.`` and ``_`` prefixed names."""
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _list_folder_per_row(trigger_df, directory).filter(
        ~F.col("file_path").rlike(r"/[._][^/]*\z")
    )


def assign_source_row_order(movements: DataFrame) -> DataFrame:
    """Add a ``src_row`` column that orders workbook movements by file and then by sheet row."""
    join_keys = ["file_path", "file_id"]
    files = (
        movements.select(*join_keys)
        .distinct()
        .withColumn("place", file_sort_key(F.col("file_path")))
    )
    file_ranks = running_totals(files, ["file_id", "place"], {"rank": F.lit(1)})
    src_row = F.col("rank") * xlsx.MAX_ROWS + F.col("sheet_row")
    return movements.join(file_ranks, join_keys).select(
        *movements.columns, src_row.alias("src_row")
    )


def file_sort_key(path: Column) -> Column:
    """Build a file's sort key: the number in its name, then its stem, then its full path."""
    return F.struct(
        _extract_file_number(path).alias("number"),
        _file_stem(path).alias("stem"),
        path.alias("path"),
    )


def _list_folder_per_row(trigger_df: DataFrame, directory: str) -> DataFrame:
    """List ``directory`` once per input row. An unrecognised kind falls back to the file name."""
    if not storage.exists(trigger_df.sparkSession, directory):
        raise FileNotFoundError(directory)
    files = list_files(trigger_df.select(F.lit(directory).alias("path")))
    path = F.col("file_path")
    listing = files.withColumns(
        {"file_id": _extract_file_number(path), "sheet_kind": _extract_sheet_kind(path)}
    )
    return listing.filter(F.isnotnull("size"))


def _file_stem(path: Column) -> Column:
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def _extract_file_number(path: Column) -> Column:
    """Extract the first number that starts the name or follows an underscore or space, or 0."""
    digits = F.regexp_extract(_file_stem(path), r"(?:^|[_ ])(-?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def _extract_sheet_kind(path: Column) -> Column:
    stem = _file_stem(path)
    matches = [
        F.when(stem.rlike(f"(?i){kind}|{spanish_name}"), kind)
        for kind, spanish_name in SPANISH_KINDS.items()
    ]
    kinds = F.array_compact(F.array(*matches))
    return F.when(F.size(kinds) == 1, kinds[0]).otherwise(
        F.regexp_replace(stem, r"_-?\d+\z", "")
    )
