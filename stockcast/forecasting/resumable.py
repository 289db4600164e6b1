"""Forecast runs that checkpoint their results in chunks and can resume after an interruption."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.forecasting.models import ALL_MODELS, Model
from stockcast.forecasting.tournament import forecast_demand
from stockcast.operators.panel import fitting_task_count, require_history
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.batch_tables import BatchTable
from stockcast.storage import materialize_table

logger = logging.getLogger(__name__)

SAVED_FORECAST_FIELDS = {
    "product_id": "bigint",
    "week_start": "date",
    "forecast": "double",
    "model": "string",
    "mse": "double",
    "used_fallback": "boolean",
    "run_no": "int",
}
# Batch IDs are ``run_no * MAX_CHUNKS + chunk``, e.g. batch 20003 is chunk 3 of run 2.
MAX_CHUNKS = 10_000
# About one to two minutes of fitting per core, which bounds the work lost to an interruption.
_CHUNK_SERIES_PER_CORE = 10_000


def save_forecasts(
    series: DataFrame,
    path: str,
    min_chunks: int = 1,
    stop_after: int | None = None,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append forecasts for products missing from the table at ``path`` and return the full table.

    Products are split into at least ``min_chunks`` chunks, each small enough for the cluster to
    fit in minutes. Chunks are written atomically, so an interruption loses at most one.
    ``stop_after`` limits the number of chunks processed, to keep the run within a time window.
    ``run_no`` identifies the run that wrote each row.

    Raises:
        ValueError: If the saved forecasts do not start the week after ``series`` ends.
    """
    spark = series.sparkSession
    table = BatchTable(spark, path, SAVED_FORECAST_FIELDS)
    batch_ids = table.batches()
    saved = (
        table.read(batch_ids)
        .groupBy("product_id")
        .agg(F.min("week_start").alias("saved_from"))
    )
    products = require_history(series, settings.min_series_weeks).join(
        saved, "product_id", "left"
    )
    is_pending = F.isnull("saved_from")
    product_hash = F.xxhash64("product_id")
    num_pending, min_hash, max_hash, is_stale = products.agg(
        F.count_if(is_pending),
        F.min(F.when(is_pending, product_hash)),
        F.max(F.when(is_pending, product_hash)),
        F.bool_or(F.datediff("saved_from", "last_week") != 7),
    ).first()
    if is_stale:
        raise ValueError(
            f"{path} holds the forecast of another week; save to a new table"
        )
    if num_pending == 0:
        return table.read()

    run_no = max(batch_ids, default=0) // MAX_CHUNKS + 1
    num_cores = spark.sparkContext.defaultParallelism
    num_chunks = min(
        max(min_chunks, math.ceil(num_pending / (num_cores * _CHUNK_SERIES_PER_CORE))),
        MAX_CHUNKS,
    )
    pending = (
        products.filter(is_pending).drop("saved_from").withColumn("slot", product_hash)
    )
    if len(range(num_chunks)[:stop_after]) > 1:
        # Range-partition by hash so each chunk reads only its own series and avoids a full scan.
        pending = materialize_table(
            pending.repartitionByRange(num_chunks * num_cores, "slot")
        )
    num_tasks = fitting_task_count(spark, num_pending // num_chunks)
    bounds = [
        min_hash + (max_hash + 1 - min_hash) * chunk // num_chunks
        for chunk in range(num_chunks + 1)
    ]
    for chunk in range(num_chunks)[:stop_after]:
        chunk_series = pending.filter(
            F.col("slot").between(bounds[chunk], bounds[chunk + 1] - 1)
        )
        repartitioned = chunk_series.drop("slot").repartition(num_tasks, "product_id")
        forecasts = forecast_demand(repartitioned, models, settings)
        table.append(
            forecasts.withColumn("run_no", F.lit(run_no)), run_no * MAX_CHUNKS + chunk
        )
        logger.info("Run %d saved chunk %d of %d", run_no, chunk + 1, num_chunks)
    return table.read()
