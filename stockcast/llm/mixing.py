"""Mix sources to target weights with weighted fair queueing, using only Spark SQL.

Each source is a queue of documents, randomly reordered for every epoch. A document's virtual finish
time is the source's cumulative word count, including that document, divided by the source's weight.
Serving all queues in finish-time order keeps every segment of the stream close to the target
weights. When a source is exhausted, its share is redistributed among the others.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import lookup
from stockcast.llm.strings import word_count
from stockcast.operators.ordering import running_totals
from stockcast.storage import materialize_table


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Its derived tables hold ids and sizes; no text has been shuffled."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def allocation(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per row, with counts in words."""
        allocated_words = self.schedule.groupBy("row").agg(
            F.sum("taken").alias("taken")
        )
        return self.sized.join(allocated_words, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def stream(self) -> DataFrame:
        """Return one row per scheduled document occurrence, adding ``epoch, position, taken``.

        Epochs start at 0 and positions at 1; sort by position to read the mix in order. Texts are
        not truncated, so consumers should read only the first ``taken`` words. If an added column's
        name collides with an input column, the input is kept and the new one gets a ``mix_`` prefix.
        """

        def make_unique_name(name: str) -> str:
            return (
                make_unique_name(f"mix_{name}")
                if name in map(str.lower, self.docs.columns)
                else name
            )

        content_key = _content_key(self.docs).alias("content")
        keyed_docs = self.docs.select(content_key, F.struct("*").alias("doc"))
        mix_columns = [
            F.col(name).alias(make_unique_name(name))
            for name in ("epoch", "position", "taken")
        ]
        scheduled_docs = keyed_docs.dropDuplicates(["content"]).join(
            self.schedule, "content"
        )
        return scheduled_docs.select("doc.*", *mix_columns)


def cycle_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code-point order with null last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    ranked = running_totals(sources, ["unnamed", "source"], {"rank": F.lit(1)})
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([float(w) for w in cycle]), cycle_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id, text, source``) using ``weights`` (``source, weight``).

    The mix is capped at ``budget`` times the corpus word count, allocated by weight. No document is
    used more than ``max_epochs`` times, and a source's shortfall is redistributed to the others.
    A source's last scheduled document is truncated so that its target is met to within one word.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    multiple weights for one source are summed. Null and blank texts have size 0 and are never
    scheduled. Duplicate rows and rows with null ids are separate documents. Finish-time ties are
    broken by a seeded hash, so the result is deterministic under any partitioning. Other columns
    are ignored, and empty input returns an empty mix.
    """
    doc_stats = materialize_table(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("source").alias("queue"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("lot"),
            _content_key(docs).alias("content"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    word_budget = budget * (doc_stats.agg(F.sum("size")).first()[0] or 0)
    sized = lookup(
        doc_stats,
        _allocate_word_budget(doc_stats, weights, word_budget, max_epochs),
        "queue",
        "documents",
    )

    doc_epochs = (
        sized.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(F.col("epoch") * F.col("source_size") < F.col("target"))
        .withColumn("lot", F.xxhash64("lot", "epoch"))
        .select(
            "queue",
            "epoch",
            "lot",
            "row",
            "content",
            "size",
            "weight",
            _floor_word_count("target"),
        )
    )
    queued = running_totals(
        doc_epochs, ["epoch", "lot", "row"], {"queued": F.col("size")}, ["queue"]
    )
    capped_total = F.least("queued", "target")
    finish_times = queued.select(
        (capped_total / F.col("weight")).alias("finish"),
        "lot",
        "row",
        "content",
        "epoch",
        (capped_total - F.col("queued") + F.col("size")).alias("taken"),
    )
    totals = {"served": F.col("taken"), "position": F.lit(1)}
    schedule = running_totals(
        finish_times.filter(F.col("taken") > 0), ["finish", "lot", "row"], totals
    )
    return MixPlan(
        docs, sized, schedule.filter(F.col("served") <= math.ceil(word_budget))
    )


def _floor_word_count(column_name: str) -> Column:
    """Round down, with a tolerance for floating-point error just below an integer."""
    return F.floor(F.col(column_name) + 1e-6).alias(column_name)


def _content_key(docs: DataFrame) -> Column:
    """Build a join key that is equal only for interchangeable rows."""
    metadata = F.struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    return F.concat_ws(":", "doc_id", F.xxhash64("text", F.to_json(metadata)))


def _allocate_word_budget(
    doc_stats: DataFrame, weights: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``word_budget`` across the queues by weight, capping each at its capacity.

    Queues are exhausted in order of capacity divided by weight. For each queue, compute the virtual
    time at which the budget runs out, assuming only the preceding queues are exhausted. The maximum
    of these times is the actual end time.
    """
    queue_weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .groupBy(F.xxhash64("source").alias("queue"))
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    queues = materialize_table(
        doc_stats.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(queue_weights, "queue", "left")
        .fillna({"weight": 0.0})
    )
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    total_weight = queues.agg(F.sum(weight)).first()[0] or 0.0
    cumulative_totals = running_totals(
        queues.filter(weight > 0).withColumn("dry_at", capacity / weight),
        ["dry_at", "queue"],
        {"supply_so_far": capacity, "weight_so_far": weight},
    )
    candidate_end_time = F.try_divide(
        word_budget - (F.col("supply_so_far") - capacity),
        total_weight - (F.col("weight_so_far") - weight),
    )
    end_time = cumulative_totals.agg(F.max(candidate_end_time)).first()[0] or 0.0
    return queues.withColumn(
        "target", F.least(weight * end_time, capacity.cast("double"))
    )
