"""Parquet input and output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.sources.schemas import TABLES, conform_to_schema, to_ddl
from stockcast.storage import find_last_path

# A glob for the files that Spark reads: those not hidden by a leading dot or underscore.
_VISIBLE_FILES_GLOB = "[^._]*"
# By default Spark skips files over a week older than the newest, as backfilled files often are.
_UNLIMITED_FILE_AGE = "10000000d"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet`` and enforce its schema."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def fingerprint_tables(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Hash the path, size and modification time of the tables' files without opening them."""
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return files.agg(
        F.concat_ws(":", F.count("*"), F.hex(F.bit_xor(metadata_hash)))
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that arrive in ``<data_dir>/<table>.parquet``, regardless of file age."""
    table_dir = f"{data_dir}/{table}.parquet"
    # A stream reads a missing column as nulls, so validate the schema of existing files first.
    if find_last_path(spark, f"{table_dir}/{_VISIBLE_FILES_GLOB}"):
        read_table(spark, data_dir, table)
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    return conform_to_schema(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(table_dir), table
    )


def replace_table(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Overwrite ``<out_dir>/<table>.parquet`` with ``df`` and read the result back."""
    path = f"{out_dir}/{table}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
