"""Market basket analysis: find products that are frequently ordered together.

Pairs are partitioned by their less frequent product, whose task receives the more frequent products
of each basket as one array. This limits skew from best-sellers, and the many pairs below minimum
support are filtered out without being shuffled.

An oversized basket, such as a placeholder order, would still generate too many pairs. However, a
pair with a support of at least n is still found when any n - 1 baskets are skipped. Each product's
largest oversized baskets are therefore deferred: they generate no candidate pairs and are only
checked against candidates from its other baskets. Any remaining oversized baskets are split into
tiles to spread pair generation across tasks. The counts remain exact.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import EPSILON
from stockcast.storage import (
    materialize,
    materialize_table_with_metrics,
    materialize_table,
)

_BASKET_KEY = ["so", "customer_id"]
_PAIR_KEY = ["product_id", "companion_id"]
# Small enough for a task to aggregate in memory.
_PAIRS_PER_TASK = 1_000_000


def top_copurchased_products(
    order_lines: DataFrame, top_k: int = 10, min_support: int = 3, tile_size: int = 500
) -> DataFrame:
    """Return each product's ``top_k`` most similar co-purchased products (companions).

    A basket is the set of products a customer kept from one order, and a pair must share at least
    ``min_support`` baskets. ``similarity`` is the Jaccard index of the two products' basket sets,
    with ties going to the smaller id. ``confidence`` is P(companion | product), and ``lift`` is
    that confidence divided by P(companion).
    """
    has_positive_qty = F.nanvl("product_qty", F.lit(0.0)) > EPSILON
    items = materialize_table(
        order_lines.filter(has_positive_qty).select(*_BASKET_KEY, "product_id")
    )
    size = F.col("size")
    basket_sizes, metrics = materialize_table_with_metrics(
        items.groupBy(*_BASKET_KEY).agg(F.count("*").alias("size")),
        baskets=F.count("*"),
        largest=F.max(size),
        pairs=F.sum(F.when(size <= tile_size, size * (size - 1) / 2)),
    )
    product_counts = materialize(items.groupBy("product_id").count())
    parallelism = order_lines.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil((metrics["pairs"] or 0) / _PAIRS_PER_TASK), parallelism
    )
    if (metrics["largest"] or 0) <= tile_size:
        pair_counts = _count_cooccurrences(
            items, product_counts.withColumn("needed", F.lit(min_support)), n_partitions
        )
    else:
        oversized = basket_sizes.filter(size > tile_size)
        pair_counts = _count_with_pruning(
            items, product_counts, oversized, min_support - 1, tile_size, n_partitions
        )

    pair_support = F.col("shared_baskets")
    product_support = F.col("own")
    companion_support = F.col("other")
    similarity = pair_support / (product_support + companion_support - pair_support)
    rank_window = Window.partitionBy("product_id").orderBy(
        similarity.desc(), "companion_id"
    )
    return (
        pair_counts.filter(pair_support >= min_support)
        .join(product_counts.toDF("companion_id", "other"), "companion_id")
        .join(product_counts.toDF("product_id", "own"), "product_id")
        .select(
            *_PAIR_KEY,
            F.row_number().over(rank_window).alias("companion_rank"),
            pair_support,
            similarity.alias("similarity"),
            (pair_support / product_support).alias("confidence"),
            (
                pair_support
                / product_support
                / (companion_support / metrics["baskets"])
            ).alias("lift"),
        )
        .filter(F.col("companion_rank") <= top_k)
    )


def _count_cooccurrences(
    items: DataFrame, products: DataFrame, n_partitions: int
) -> DataFrame:
    """Count shared baskets once per unordered pair, then emit each pair in both directions.

    ``products`` holds each product's basket ``count`` and the minimum support ``needed`` by its
    pairs.
    """
    frequent_items = items.join(products.filter("count >= needed"), "product_id")
    item_struct = F.struct("count", "product_id", "needed")
    baskets = frequent_items.groupBy(*_BASKET_KEY).agg(
        F.sort_array(F.collect_list(item_struct), asc=False).alias("all")
    )
    more_frequent_ids = F.slice("ids", 1, F.col("place")).alias("commoner")
    counts = (
        baskets.selectExpr("`all`.product_id AS ids", "posexplode(`all`) AS (place, a)")
        .filter(F.col("place") > 0)
        .select(F.col("a.product_id").alias("a"), "a.needed", more_frequent_ids)
        .repartition(n_partitions, "a")
        .select("a", "needed", F.explode("commoner").alias("b"))
        .groupBy("a", "b", "needed")
        .count()
        .filter("count >= needed")
    )
    return counts.selectExpr("stack(2, a, b, b, a)", "count").toDF(
        *_PAIR_KEY, "shared_baskets"
    )


def _increment_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Increment each pair's count once per occurrence in ``pairs``."""
    pair_support = F.sum("shared_baskets").alias("shared_baskets")
    return (
        counts.union(pairs.select(*_PAIR_KEY, F.lit(1)))
        .groupBy(*_PAIR_KEY)
        .agg(pair_support)
    )


def _count_with_pruning(
    items: DataFrame,
    product_counts: DataFrame,
    oversized: DataFrame,
    max_deferred: int,
    tile_size: int,
    n_partitions: int,
) -> DataFrame:
    """Count shared baskets for every pair with support above ``max_deferred``.

    The result may also include some pairs with lower support.
    """
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), *_BASKET_KEY)
    n_tiles = F.ceil(F.col("size") / tile_size)
    oversized_items = materialize_table(
        items.join(oversized, _BASKET_KEY).withColumn(
            "is_deferred", F.row_number().over(size_window) <= max_deferred
        )
    )
    tiles = oversized_items.groupBy(
        *_BASKET_KEY, F.pmod(F.xxhash64("product_id"), n_tiles).alias("tile")
    ).agg(F.collect_list("product_id").alias("products"))
    probes = oversized_items.filter("NOT is_deferred").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tile_pairs = (
        probes.join(tiles, [*_BASKET_KEY, "tile"])
        .withColumn("companion_id", F.explode("products"))
        .filter("product_id != companion_id")
    )
    # Each of a product's oversized baskets may add one to a pair's support, so lower its threshold.
    oversized_counts = oversized_items.groupBy("product_id").agg(
        F.count("*").alias("spare")
    )
    threshold = max_deferred + 1 - F.coalesce("spare", F.lit(0))
    products = product_counts.join(oversized_counts, "product_id", "left").withColumn(
        "needed", threshold
    )
    regular_counts = _count_cooccurrences(
        items.join(oversized, _BASKET_KEY, "left_anti"), products, n_partitions
    )
    candidates = materialize_table(_increment_counts(regular_counts, tile_pairs))

    companions = oversized_items.select(
        *_BASKET_KEY, F.col("product_id").alias("companion_id")
    )
    deferred_probes = candidates.join(
        oversized_items.filter("is_deferred"), "product_id"
    )
    return _increment_counts(
        candidates, deferred_probes.join(companions, companions.columns, "left_semi")
    )
