"""Exact candidate generation for MinHash buckets that are too large to enumerate all pairs.

An oversized bucket holds a large group of near-duplicates, or unrelated texts that share a passage.
Its texts are re-bucketed by their rarest shingles, using the prefix and positional filters of Xiao
et al. (2008). Two similar texts always land in the bucket of their rarest shared shingle, while a
common passage only groups texts that contain little else.

Near-duplicates still share buckets, so members are first compared with one or two pivots. After
that, only the outliers (members outside a bucket's largest component) need further comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import balanced_join, broadcast_if_small, lookup
from stockcast.llm.minhash import MinHash
from stockcast.storage import materialize_table

_MEMBERS_PER_SALT = 256
_BUCKET_SIZE_KEY = ["bucket", "size"]


def rare_shingle_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket ``node, size, text`` rows by their rarest shingles.

    Returns ``bucket, node, size, reach, previous, typicality``. ``reach`` is the size of the
    largest set that the text can match if this bucket is their rarest shared shingle. ``previous``
    is the preceding bucket in the text's prefix.
    """
    min_percent = minhash.min_percent

    def explode_shingles(df: DataFrame) -> DataFrame:
        shingle = F.explode(minhash.shingles(F.col("text")))
        return df.select("node", "size", shingle.alias("bucket"))

    # One row per shared shingle, plus one row per text counting the shingles unique to it.
    is_unique = F.col("holders") == 1
    shingle_counts = materialize_table(
        explode_shingles(texts)
        .groupBy("bucket")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .groupBy(
            F.when(~is_unique, F.col("bucket")).alias("bucket"),
            F.when(is_unique, F.col("node")).alias("node"),
        )
        .agg(F.sum("holders").alias("holders"))
    )
    shared_counts = shingle_counts.filter(F.isnotnull("bucket")).drop("node")
    unique_counts = shingle_counts.filter(F.isnotnull("node")).select(
        "node", F.col("holders").alias("private")
    )
    candidates = texts.join(broadcast_if_small(unique_counts), "node", "left").filter(
        100 * F.coalesce("private", F.lit(0)) <= (100 - min_percent) * F.col("size")
    )
    ranked = (
        lookup(explode_shingles(candidates), shared_counts, "bucket", "holders")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "bucket")))["bucket"].alias(
                "shared"
            ),
            F.sum(F.floor(1000 * F.log("holders"))).alias("typicality"),
        )
    )
    min_overlap = F.ceil(min_percent * F.col("size") / 100)
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    prefix_entries = F.transform(
        F.slice("shared", 1, prefix_length),
        lambda bucket, position: F.struct(
            bucket.alias("bucket"),
            F.get("shared", position - 1).alias("previous"),
            (F.size("shared") - position).cast("long").alias("overlap"),
        ),
    )
    max_match_size = F.floor(
        (100 + min_percent) * F.col("overlap") / min_percent
    ) - F.col("size")
    return materialize_table(
        ranked.select("node", "size", "typicality", F.inline(prefix_entries))
        .withColumn("reach", max_match_size)
        .drop("overlap")
    )


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair members with two pivot outliers per bucket: the smallest and one of the modal size.

    The first is the best match for texts that share a passage. The second has the highest
    ``typicality`` for its size, which identifies the original in a group of edited copies.
    """
    candidate = F.struct("typicality", "node", "component", "size", "reach")
    pivots = materialize_table(
        members.groupBy("bucket", "size")
        .agg(
            F.count("*").alias("population"),
            F.count_if("stray").alias("strays"),
            F.max(F.when(F.col("stray"), candidate)).alias("pivot"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("population").alias("population"),
            F.min_by("pivot", F.when(F.col("strays") > 0, F.col("size"))).alias(
                "smallest"
            ),
            F.max_by("pivot", F.struct("strays", "size")).alias("usual"),
        )
        .filter(F.col("population") > 1)
    )
    return (
        lookup(members, pivots, "bucket", "population")
        .withColumn("pivot", F.explode(F.array("smallest", "usual")))
        .filter(
            "component != pivot.component AND size <= pivot.reach AND pivot.size <= reach"
        )
        .select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
    )


def flag_outliers(members: DataFrame) -> DataFrame:
    """Flag members outside their bucket's largest ``component`` as ``stray``.

    Also adds ``lane``, a salt for splitting large buckets. Single-component buckets are dropped.
    """
    bucket_stats = materialize_table(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("population"),
            F.count("*").alias("components"),
            F.max_by("component", F.struct("count", "component")).alias("main"),
        )
    )
    num_salts = F.ceil(F.col("population") / _MEMBERS_PER_SALT)
    return materialize_table(
        lookup(members, bucket_stats, "bucket", "population")
        .filter(F.col("components") > 1)
        .select(
            *members.columns,
            (F.col("component") != F.col("main")).alias("stray"),
            F.pmod(F.xxhash64("node"), num_salts).alias("lane"),
        )
    )


def outlier_probes(members: DataFrame) -> DataFrame:
    """List the set sizes that each outlier could match within its bucket.

    ``partners`` counts the members of each size, so its sum bounds the remaining comparisons.
    """
    size_stats = members.groupBy(*_BUCKET_SIZE_KEY).agg(
        F.count("*").alias("partners"), F.max("reach").alias("farthest")
    )
    probe = F.struct("node", "component", "size", "reach", "previous").alias("visitor")
    outliers = members.filter("stray").select("bucket", probe)
    return materialize_table(
        balanced_join(outliers, materialize_table(size_stats), "bucket").filter(
            "size <= visitor.reach AND visitor.size <= farthest"
        )
    )


def remaining_pairs(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Return all cross-component candidate pairs that the filters cannot prune."""
    already_paired = F.coalesce(
        F.col("previous") == F.col("visitor.previous"), F.lit(False)
    )
    salts = members.select(*_BUCKET_SIZE_KEY, "lane").distinct()
    return (
        probes.join(broadcast_if_small(materialize_table(salts)), _BUCKET_SIZE_KEY)
        .join(members, salts.columns)
        .filter("component != visitor.component AND visitor.size <= reach")
        .filter(~already_paired)
        .select(F.col("node").alias("a"), F.col("visitor.node").alias("b"))
    )
