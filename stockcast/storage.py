"""Shared storage helpers for intermediate results that must survive executor loss."""

import json
import logging
import tempfile
import uuid
from contextlib import closing

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

logger = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def resolve_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints go there.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stockcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, requested_dir: str | None = None) -> str:
    """Return ``requested_dir`` if given, otherwise a unique path under the shared directory."""
    out_dir = requested_dir or _generate_unique_path(spark, "output")
    logger.info("Writing to %s", out_dir)
    return out_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that repeated reads do not recompute it."""
    resolve_shared_dir(df.sparkSession)
    # toDF assigns new expression IDs to the columns, so the result can be joined with its source.
    return df.toDF(*df.columns).checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but writes Parquet, for large results where readers need only a subset."""
    path = _generate_unique_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run ``materialize_table`` and compute ``aggregates``, scanning only the columns they need."""
    staged_df = materialize_table(df)
    return staged_df, staged_df.agg(*_alias_aggregates(aggregates)).first().asDict()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also collects ``aggregates`` as JSON values during the write."""
    resolve_shared_dir(df.sparkSession)
    # In Spark 4.1 an ``Observation`` makes its session unserialisable, which breaks MLlib models.
    observed_df = df.toDF(*df.columns).observe("seen", *_alias_aggregates(aggregates))
    checkpointed_df = observed_df.checkpoint()
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("seen").json()
    )


def create_local_dataframe(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a small DataFrame from column lists, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.table(columns))


def get_working_dir(spark: SparkSession) -> str:
    """Return the fully qualified directory against which Spark resolves unqualified paths."""
    return _locate(spark, "/")[0].getWorkingDirectory().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any filesystem Spark supports."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob, fetching them all from the JVM in a single call."""
    return _glob(spark, pattern).mkString("\n").splitlines()


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, if any, without fetching the rest from the JVM."""
    paths = _glob(spark, pattern)
    return None if paths.isEmpty() else paths.last().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    parent_dir, _, name = path.rpartition("/")
    filesystem, temp_path = _locate(spark, f"{parent_dir}/_{name}")
    with closing(filesystem.create(temp_path)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(temp_path, _locate(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in aggregates.items()]


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> JavaObject:
    """Return the sorted paths that match ``pattern`` as a JVM sequence."""
    filesystem, glob_path = _locate(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.globStatus(glob_path)
    )
    if paths is None:
        return spark._jvm.PythonUtils.toSeq([])
    return spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths)


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{resolve_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
