"""Group near-duplicate documents using MinHash LSH with tensored banding.

1. Documents with the same shingle set are deduplicated into one node.
2. Half keys unique to one node are dropped. Every pair of the remaining ones is a table key,
   and nodes that share a table key are candidates.
3. A table key made of two hot half keys has a bucket of unbounded size. Its nodes are handled by
   ``crowds``, which preserves their connectivity without enumerating all pairs.
4. Candidates are verified on their full shingle sets, unless earlier edges already connect them.
5. If most pairs in a hot group are still unresolved, ``dense_crowds`` compares it block by block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm import crowds, dense_crowds
from stockcast.llm.components import connected_components
from stockcast.llm.frames import broadcast_if_small, lookup
from stockcast.llm.minhash import MinHash
from stockcast.storage import materialize_table

# Stop the pivot rounds once at most this many comparisons remain per bucket entry.
_COMPARISONS_PER_ENTRY = 4
_PAIRS_PER_SALT = 128


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the
    document with that id. A to Z are lower-cased and texts are compared without truncation.

    A text shorter than the shingle size forms a single shingle. A null, empty or blank text has no
    shingles and forms its own group. Duplicate rows each get a result row. Rows with null ids are
    grouped too, but ``component_id`` is null only if the group has no other id. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _group_representatives(docs, minhash).select(
        F.col("identity.doc_id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        F.col("identity.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all its columns unchanged.

    If the row with the smallest id is duplicated, only one copy is kept.
    """
    duplicates = materialize_table(
        _group_representatives(docs, minhash)
        .groupBy("identity", (F.col("identity") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(
        _row_identity().alias("identity"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates), "identity", "left_anti"
    )
    duplicated_representatives = duplicates.filter("leads")
    if not duplicated_representatives.isEmpty():
        copies = keyed_docs.join(
            broadcast_if_small(duplicated_representatives), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(copies.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def _row_identity() -> Column:
    """Build a row key that distinguishes texts with the same id and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _group_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``identity``, shingle set ``size`` and group representative (``leader``)."""
    sketches = materialize_table(
        docs.select(
            _row_identity().alias("identity"),
            minhash.sketch(F.col("text")).alias("sketch"),
        ).select("identity", "sketch.*")
    )
    non_empty = sketches.filter(F.col("size") > 0)
    nodes = materialize_table(
        non_empty.groupBy("digest", "size")
        .agg(
            F.min("identity").alias("identity"),
            F.first("halves").alias("halves"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _cluster_candidates(docs, _shared_half_keys(nodes, minhash), minhash)
    clustered_nodes = _with_component(
        nodes.select("node", "digest", "identity", "copies"), components
    )
    representatives = materialize_table(
        clustered_nodes.groupBy("component").agg(
            F.min("identity").alias("leader"), F.count("*").alias("nodes")
        )
    )
    digest_lookup = materialize_table(
        lookup(clustered_nodes, representatives, "component", "nodes").select(
            "digest", "copies", "leader"
        )
    )
    empty = sketches.filter(F.col("size") == 0).withColumn("leader", F.col("identity"))
    columns = ["identity", "size", "leader"]
    return (
        lookup(non_empty, digest_lookup, "digest", "copies")
        .select(columns)
        .union(empty.select(columns))
    )


def _shared_half_keys(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes that can share a table key, with their ``rare`` and hot (``crowded``) half keys."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_keys = materialize_table(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    is_hot_key = F.col("count") > minhash.crowd_size
    return materialize_table(
        lookup(half_keys, shared_keys, "half", "count")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(~is_hot_key, F.col("half"))).alias("rare"),
            F.collect_list(F.when(is_hot_key, F.col("half"))).alias("crowded"),
        )
        .filter(F.size("rare") + F.size("crowded") >= 2)
        .withColumn("in_crowd", F.size("crowded") >= 2)
        .join(nodes.select("node", "identity", "size"), "node")
    )


def _candidate_pairs(candidate_nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return pairs ``a, b`` that share a table key with a rare half key, which bounds bucket size."""
    larger_rare_keys = F.filter("rare", lambda half_key: half_key > F.col("first_half"))
    buckets = (
        candidate_nodes.withColumn("first_half", F.explode("rare"))
        .withColumn("second_half", F.explode(F.concat(larger_rare_keys, "crowded")))
        .groupBy(F.xxhash64("first_half", "second_half").alias("table_key"))
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "node", "in_crowd"))).alias(
                "members"
            )
        )
        .filter(F.size("members") > 1)
        .select("members")
        .distinct()
    )
    return materialize_table(
        buckets.select("members", F.posexplode("members").alias("place", "b"))
        .select(F.explode(F.slice("members", 1, F.col("place"))).alias("a"), "b")
        .filter(100 * F.col("a.size") >= minhash.min_percent * F.col("b.size"))
        .filter(~(F.col("a.in_crowd") & F.col("b.in_crowd")))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )


def _cluster_candidates(
    docs: DataFrame, candidate_nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidate pairs, most likely matches first, and return the connected components."""
    node_lookup = broadcast_if_small(
        candidate_nodes.select("identity", "node", "size", "in_crowd")
    )
    texts = materialize_table(
        docs.select(_row_identity().alias("identity"), "text")
        .join(node_lookup, "identity")
        .drop("identity")
        .dropDuplicates(["node"])
    )
    lsh_pairs = _candidate_pairs(candidate_nodes, minhash)
    bucket_entries = crowds.rare_shingle_buckets(texts.filter("in_crowd"), minhash)
    comparison_budget = _COMPARISONS_PER_ENTRY * bucket_entries.count()

    members = bucket_entries.withColumns(
        {"component": F.col("node"), "stray": F.lit(True)}
    )
    seed_pairs = lsh_pairs.groupBy("b").agg(F.min("a").alias("a"))
    edges = _verify(crowds.pivot_pairs(members).unionByName(seed_pairs), texts, minhash)
    previous_pending = math.inf
    while True:
        components = connected_components(edges)
        members = crowds.flag_outliers(_with_component(bucket_entries, components))
        probes = crowds.outlier_probes(members)
        pending_comparisons = probes.agg(F.sum("partners")).first()[0] or 0
        if (
            pending_comparisons <= comparison_budget
            or pending_comparisons > 0.9 * previous_pending
        ):
            break
        previous_pending = pending_comparisons
        edges = edges.union(_verify(crowds.pivot_pairs(members), texts, minhash))

    labelled_pairs = _with_component(lsh_pairs, components, "a").withColumnRenamed(
        "component", "other"
    )
    unconnected_pairs = (
        _with_component(labelled_pairs, components, "b")
        .filter("component != other")
        .select("a", "b")
    )
    edges = components.toDF("a", "b")
    if pending_comparisons > comparison_budget:
        dense_groups = dense_crowds.find_dense_groups(members, probes)
        edges = edges.union(dense_crowds.spanning_links(dense_groups, texts, minhash))
        probes = probes.join(
            broadcast_if_small(dense_groups), F.expr("visitor.node = node"), "left_anti"
        )
    remaining_pairs = unconnected_pairs.union(crowds.remaining_pairs(members, probes))
    return connected_components(edges.union(_verify(remaining_pairs, texts, minhash)))


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    component_lookup = broadcast_if_small(components.toDF(node_col, "component"))
    return rows.join(component_lookup, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _verify(candidates: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs ``a, b`` whose full shingle sets meet the Jaccard similarity threshold.

    A pivot can appear in most pairs, so the join is salted to avoid skew, with the pivot's text
    replicated once per salt.
    """
    pairs = materialize_table(
        candidates.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    salt_counts = materialize_table(
        pairs.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.ceil(F.count("*") / _PAIRS_PER_SALT).alias("lanes"))
    )
    salted_texts = texts.join(broadcast_if_small(salt_counts), "node").select(
        "node", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)), "size", "text"
    )
    for side in ("a", "b"):
        salt = F.pmod(F.xxhash64("a", "b"), f"{side}_lanes")
        pairs = lookup(
            pairs, salt_counts.toDF(side, f"{side}_lanes"), side, f"{side}_lanes"
        )
        pairs = pairs.withColumn(f"{side}_lane", salt)
    for side in ("a", "b"):
        join_keys = [side, f"{side}_lane"]
        pairs = pairs.join(
            salted_texts.toDF(*join_keys, f"{side}_size", f"{side}_text"), join_keys
        )

    shingle_sets = [minhash.shingles(F.col(name)) for name in ("a_text", "b_text")]
    intersection_size = F.size(F.array_intersect(*shingle_sets)).cast("long")
    min_percent = minhash.min_percent
    is_similar = (100 + min_percent) * intersection_size >= min_percent * (
        F.col("a_size") + F.col("b_size")
    )
    return materialize_table(pairs.filter(is_similar).select("a", "b"))
