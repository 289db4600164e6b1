"""Match returns to their original sales in last-in, first-out (LIFO) order.

An *account* is one customer's order lines for one product. Accounts can be heavily skewed, so the
lines are sorted and range-partitioned into evenly sized *slices*, each matched independently.
Returns left unmatched in a slice are reassigned to the nearest earlier slice in which their account
has remaining sales. This repeats until no more returns can be reassigned.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import (
    EPSILON,
    clamp_non_negative,
    total,
    zero_if_negligible,
)
from stockcast.operators.sales import WEEK_KEY
from stockcast.storage import (
    materialize,
    materialize_table_with_metrics,
    materialize_table,
)

_ACCOUNT_KEY = ("product_id", "customer_id")
_GROUP_KEY = (*_ACCOUNT_KEY, "slice")
# Each row is a match or the unmatched remainder of a sale (units > 0) or return (units < 0).
_MATCH_SCHEMA = (
    "product_id bigint, customer_id bigint, so string, week_start date, slice int, place bigint, "
    "units double, sale_so string, sale_week date"
)


def match_returns(lines: DataFrame, lines_per_slice: int = 1_000_000) -> DataFrame:
    """Match returns to sales, producing one row per pair with the matched ``units``.

    A return is an order line with a negative quantity. It is matched to the same customer's earlier
    sales of the product, net of earlier returns. Timestamp ties sort sales first, then by order
    number. Any unmatched return quantity gets a row with null ``sale_so`` and ``sale_week``.
    """
    units = F.col("units")
    quantities = lines.withColumn("units", F.nanvl("product_qty", F.lit(0.0)))
    nonzero_lines, metrics = materialize_table_with_metrics(
        quantities.filter(F.abs(units) > EPSILON).select(
            *_ACCOUNT_KEY,
            "move_date",
            (units < 0).alias("is_return"),
            "so",
            "week_start",
            units,
        ),
        count=F.count("*"),
    )
    sort_keys = (*_ACCOUNT_KEY, "move_date", "is_return", "so")
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_slices = max(math.ceil(metrics["count"] / lines_per_slice), cores)
    pending = (
        nonzero_lines.repartitionByRange(num_slices, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )

    results = []
    while pending is not None:
        processed = materialize_table(
            pending.mapInArrow(_match_partition, _MATCH_SCHEMA)
        )
        remaining = processed.filter(F.isnull("sale_so"))
        routes = materialize(_build_slice_routes(remaining))
        # Safe to broadcast: only accounts that span slices have routes, so at most one per slice.
        routed = remaining.join(F.broadcast(routes), list(_GROUP_KEY), "left")
        unmatched_returns = routed.filter((units < 0) & F.isnull("earlier")).select(
            processed.columns
        )
        results += [processed.filter(F.isnotnull("sale_so")), unmatched_returns]
        pending = None
        if not routes.filter(F.col("owes") & F.isnotnull("earlier")).isEmpty():
            target_slice = F.when(units > 0, F.col("slice")).otherwise(F.col("earlier"))
            reassigned = routed.withColumn("slice", target_slice).dropna(subset="slice")
            pending = reassigned.repartition(num_slices, "slice").sortWithinPartitions(
                "slice", "place"
            )

    return reduce(DataFrame.union, results).select(
        *_ACCOUNT_KEY,
        F.col("so").alias("return_so"),
        "sale_so",
        F.col("week_start").alias("return_week"),
        "sale_week",
        F.abs(units).alias("units"),
    )


def net_weekly_sales(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute weekly sales, deducting each return in ``matches`` from its original sale's week.

    ``booked_units`` counts each return in the week it was booked. ``undone_units`` is the part of a
    week's sales that was later returned, and ``net_units`` is the remainder, which is never
    negative. ``unmatched_units`` is the week's returns with no matching sale. Summed over all weeks
    of a product, ``net_units - unmatched_units`` equals ``booked_units``.
    """
    quantity = F.col("product_qty")
    units = F.col("units")
    is_matched = F.isnotnull("sale_so")
    booked = lines.select(
        *WEEK_KEY, quantity, clamp_non_negative(quantity).alias("sold")
    )
    returned = matches.select(
        "product_id",
        F.coalesce("sale_week", "return_week").alias("week_start"),
        F.when(is_matched, units).alias("undone"),
        F.when(~is_matched, units).alias("unmatched"),
    )
    return (
        booked.unionByName(returned, allowMissingColumns=True)
        .groupBy(*WEEK_KEY)
        .agg(
            total(quantity).alias("booked_units"),
            total("undone").alias("undone_units"),
            total("unmatched").alias("unmatched_units"),
            clamp_non_negative(
                zero_if_negligible(total("sold") - total("undone"))
            ).alias("net_units"),
        )
    )


def _build_slice_routes(remaining: DataFrame) -> DataFrame:
    """Map each account and slice to the nearest ``earlier`` slice with remaining sales.

    ``owes`` flags groups with unmatched returns. Groups with no such earlier slice are dropped.
    """
    units = F.col("units")
    account_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("slice")
    earlier_slices = account_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        remaining.groupBy(*_GROUP_KEY)
        .agg(
            F.bool_or(units < 0).alias("owes"), F.bool_or(units > 0).alias("has_sales")
        )
        .withColumn(
            "earlier",
            F.max(F.when(F.col("has_sales"), F.col("slice"))).over(earlier_slices),
        )
        .dropna(subset="earlier")
    )


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match a sorted partition batch by batch, buffering only the last, possibly incomplete group."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        starts = np.flatnonzero(np.any(_key_changes(batch), axis=0)) + 1
        if buffer and _group_key_at(buffer[-1], -1) != _group_key_at(batch, 0):
            starts = np.append(0, starts)
        if starts.size:
            complete = pa.concat_batches([*buffer, batch[: starts[-1]]])
            batch = batch[starts[-1] :]
            yield from _match_groups(
                complete, ends_slice=complete["slice"][-1] != batch["slice"][0]
            )
            buffer = []
        buffer.append(batch)
    if buffer:
        yield from _match_groups(pa.concat_batches(buffer), ends_slice=True)


def _group_key_at(batch: pa.RecordBatch, idx: int) -> list[int]:
    return [batch[name][idx].as_py() for name in _GROUP_KEY]


def _key_changes(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return one boolean mask per group key column, marking changes between consecutive rows."""
    return [
        keys[1:] != keys[:-1]
        for keys in (batch[name].to_numpy() for name in _GROUP_KEY)
    ]


def _match_groups(batch: pa.RecordBatch, ends_slice: bool) -> Iterator[pa.RecordBatch]:
    """Yield the LIFO matches within complete groups, plus remainders for cross-slice matching."""
    changes = _key_changes(batch)
    group_ids = np.append(0, np.any(changes, axis=0).cumsum())
    remaining = batch["units"].to_numpy().copy()

    matches, stack = [], []
    for idx in np.flatnonzero(np.isin(group_ids, group_ids[remaining < 0])):
        if remaining[idx] > 0:
            stack.append(idx)
        while (
            -remaining[idx] > EPSILON
            and stack
            and group_ids[sale_idx := stack[-1]] == group_ids[idx]
        ):
            matched = min(remaining[sale_idx], -remaining[idx])
            matches.append((idx, matched, sale_idx))
            remaining[idx], remaining[sale_idx] = (
                remaining[idx] + matched,
                remaining[sale_idx] - matched,
            )
            if not remaining[sale_idx] > EPSILON:
                stack.pop()

    # Only the last account in a slice can have returns in a later slice.
    is_last_group = np.isin(group_ids, group_ids[np.append(changes[-1], ends_slice)])
    is_open = (remaining < -EPSILON) | ((remaining > EPSILON) & is_last_group)
    matches += [(idx, remaining[idx], None) for idx in np.flatnonzero(is_open)]
    if matches:
        line_indices, units, sale_indices = map(list, zip(*matches, strict=True))
        lines = batch.select(
            [*_ACCOUNT_KEY, "so", "week_start", "slice", "place"]
        ).take(line_indices)
        matched_sales = batch.select(["so", "week_start"]).take(
            pa.array(sale_indices, pa.int64())
        )
        names = [*lines.column_names, "units", "sale_so", "sale_week"]
        yield pa.record_batch(
            [*lines.columns, pa.array(units), *matched_sales.columns], names=names
        )
