"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.operators.sales import WEEK_KEY, is_sale, latest_week, with_weeks_ago

# 2**13 HyperLogLog registers give a standard error near 1% and use at most about 8 KB.
DISTINCT_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Top-k counters per warehouse, enough to keep count errors under 0.1% of its movements.
TRACKED_PRODUCTS = 4000


def weekly_customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers and a line count per product and week."""
    return lines.groupBy(*WEEK_KEY).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("customers"),
    )


def customer_reach_from_sketches(
    sketches: DataFrame, window_weeks: Sequence[int]
) -> DataFrame:
    """Estimate distinct customers per product for each trailing window in ``window_weeks``."""
    return (
        with_weeks_ago(sketches, latest_week(sketches))
        .withColumn("window_weeks", F.explode(F.lit(sorted(set(window_weeks)))))
        .filter(F.col("weeks_ago") < F.col("window_weeks"))
        .groupBy("product_id", "window_weeks")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def order_size_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each product's positive order quantities, without interpolating."""
    quantiles = F.percentile_approx(
        "product_qty", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        lines.filter(F.col("product_qty") > 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("product_qty").alias("max_qty"),
        )
    )


def frequent_products(movements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of a warehouse's sales movements in one pass.

    The threshold is lowered by 25% so that slightly underestimated products are not missed.
    """
    threshold = 0.75 * min_share
    top_products = F.expr(
        f"approx_top_k(product_id, {math.ceil(1 / threshold)}, {TRACKED_PRODUCTS})"
    )
    return (
        movements.filter(is_sale() & F.isnotnull("wh_id"))
        .groupBy("wh_id")
        .agg(top_products.alias("leaders"), F.count("*").alias("warehouse_moves"))
        .select(
            "wh_id", F.inline("leaders").alias("product_id", "moves"), "warehouse_moves"
        )
        .filter(F.col("moves") >= threshold * F.col("warehouse_moves"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, scanning each table once."""
    return reduce(
        DataFrame.unionByName, [_profile_table(*entry) for entry in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(col_name: str) -> Column:
        # Hash the values so one sketch type supports every data type, including empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), DISTINCT_PRECISION
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(col_name)).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    column_stats = F.array(*map(build_column_stats, df.columns))
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
