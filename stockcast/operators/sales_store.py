"""Persisted order line and weekly sales tables, updated incrementally from movement batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions import exact_sums
from stockcast.functions.numbers import zero_if_negligible
from stockcast.functions.rules import first_match
from stockcast.operators.sales import (
    FIRST_VALUES,
    LINE_KEY,
    WEEK_KEY,
    combine_line_parts,
    latest_week,
    to_line_parts,
    line_week,
    trailing_weeks,
    with_weeks_ago,
)
from stockcast.sources.batch_tables import PartitionedUpsertTable
from stockcast.sources.sorted_tables import SortedTable
from stockcast.task_sizes import small_tasks

WEEKLY_MEASURES = {"units": "double", "customers": "bigint", "order_count": "bigint"}
STORED_WEEK_SCHEMA = {
    "product_id": "bigint",
    "week_start": "date",
    **WEEKLY_MEASURES,
    "exact_units": exact_sums.DIGITS_SCHEMA,
}
CUSTOMER_KEY = (*WEEK_KEY, "customer_id")
CUSTOMER_WEEK_SCHEMA = {
    "product_id": "bigint",
    "week_start": "date",
    "customer_id": "bigint",
    "order_count": "bigint",
}
ORDER_LINE_SCHEMA = {
    "so": "string",
    "product_id": "bigint",
    **dict.fromkeys(FIRST_VALUES, "bigint"),
    "product_qty": "double",
    "move_date": "timestamp_ntz",
    "week_start": "date",
    "moves": "bigint",
}
STORED_LINE_SCHEMA = {
    **ORDER_LINE_SCHEMA,
    **{f"{name}_row": "bigint" for name in FIRST_VALUES},
}

_WEEKS_PER_PARTITION = 4
_PERIOD_PARTITION_EXPR = f"floor(unix_date(week_start) / {7 * _WEEKS_PER_PARTITION})"
# Order line columns that feed the weekly aggregates.
_SALE_COLUMNS = ("week_start", "customer_id", "product_qty")
# Approximate skew threshold in movements per line and batch, and the equivalent count in a sample.
_CROWDED_MOVES, _SAMPLED_MOVES = 100_000, 20


class SalesStore:
    """Three sales tables that merge new movements incrementally, reading only affected data.

    ``lines`` holds all order lines, including undated ones, as mergeable partial aggregates.
    It is sorted by order number, so a batch reads only the files covering its own orders. When a
    line changes, its old sale is retracted from the weekly aggregates and its new sale is added,
    so the week's other lines are never read. To support this, ``weekly`` stores units as an exact
    sum, and ``customers`` counts lines per product, week and customer to maintain distinct
    customer counts. Both are partitioned by date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        old_sale_schema = (
            "struct<week_start: date, customer_id: bigint, product_qty: double>"
        )
        self.lines = SortedTable(
            spark,
            f"{path}/order_lines",
            STORED_LINE_SCHEMA,
            LINE_KEY,
            notes={"old_sale": old_sale_schema},
        )
        self.customers = PartitionedUpsertTable(
            spark,
            f"{path}/customer_weeks",
            CUSTOMER_WEEK_SCHEMA,
            CUSTOMER_KEY,
            _PERIOD_PARTITION_EXPR,
            notes={"gain": "struct<customers: bigint, order_count: bigint>"},
        )
        self.weekly = PartitionedUpsertTable(
            spark,
            f"{path}/weekly_sales",
            STORED_WEEK_SCHEMA,
            WEEK_KEY,
            _PERIOD_PARTITION_EXPR,
        )

    def merge(self, movements: DataFrame, batch_id: int) -> None:
        """Merge a batch of movements idempotently. A retry completes an interrupted merge."""
        if not self.lines.has_applied(batch_id):
            parts = to_line_parts(movements)
            count = parts.count()
            if count > _CROWDED_MOVES:
                parts, count = _preaggregate_skewed_lines(parts, count)
            with small_tasks(parts.sparkSession, count):
                self.lines.upsert(
                    self._revised_lines(parts, count), batch_id, expected_rows=count
                )
        self.update_weeks()

    def replace_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert complete order lines and remove those marked ``deleted``.

        Intended for sources that can retract movements. Call ``update_weeks`` afterwards.
        """
        old_sales = self.lines.read(matching=lines).select(
            *LINE_KEY, F.struct(*_SALE_COLUMNS).alias("old_sale")
        )
        lines_with_week = lines.withColumn("week_start", line_week())
        self.lines.upsert(
            lines_with_week.join(old_sales, list(LINE_KEY), "left"), batch_id
        )

    def update_weeks(self) -> None:
        """Apply all pending order line batches to the weekly aggregates."""
        for batch_id in self.lines.batches_after(self.weekly.last_batch()):
            with small_tasks(self._spark, self.lines.rows_written(batch_id)):
                if not self.customers.has_applied(batch_id):
                    self.customers.upsert(self._revised_customers(batch_id), batch_id)
                self.weekly.upsert(self._revised_weeks(batch_id), batch_id)

    def catch_up(self, movements: DataFrame, max_src_row: int) -> None:
        """Merge rows appended since the last merge, up to ``max_src_row``.

        That ``src_row`` value is also the batch ID, which prevents double-counting movements.
        """
        self.merge(
            movements.filter(self.lines.pending("src_row", max_src_row)), max_src_row
        )

    def weekly_sales(self) -> DataFrame:
        """Return the current units, customer counts and line counts per product and week."""
        return self.weekly.read().drop("exact_units")

    def recent_weeks(self, lookback: int) -> DataFrame:
        """Return sales for the latest week and ``lookback`` prior weeks, with ``weeks_ago``."""
        # Merging only moves lines to later weeks, so the latest partition still contains sales.
        recent_sales = self.weekly.read(
            parts=self.weekly.parts()[-(lookback // _WEEKS_PER_PARTITION + 2) :]
        )
        return trailing_weeks(
            with_weeks_ago(recent_sales, latest_week(recent_sales)), lookback
        )

    def weekly_changes(self, batch_id: int) -> DataFrame:
        """Return the weekly rows a batch inserted, deleted or updated, with their prior units."""
        written_rows = self.weekly.changes(batch_id)
        old_rows = self.weekly.read(matching=written_rows, as_of=batch_id - 1)
        measures = F.struct(*WEEKLY_MEASURES)
        units = F.col("units")
        old_units = F.col("old.units")
        units_changed = (units != old_units) & (
            zero_if_negligible(units - old_units) != 0
        )
        counts_changed = F.expr(
            "customers != old.customers OR order_count != old.order_count"
        )
        change_type = first_match(
            {
                "deleted": F.col("deleted"),
                "inserted": F.isnull("old"),
                "updated": units_changed | counts_changed,
            }
        )
        return (
            written_rows.join(
                old_rows.select(*WEEK_KEY, measures.alias("old")),
                list(WEEK_KEY),
                "left",
            )
            .select(
                *WEEK_KEY,
                change_type.alias("change_type"),
                old_units.alias("old_units"),
                *WEEKLY_MEASURES,
            )
            .filter(F.isnotnull("change_type"))
        )

    def _revised_lines(self, parts: DataFrame, count: int) -> DataFrame:
        """Return the new state of each line in the batch, with its prior values in ``old_sale``.

        A single shuffle both co-locates each line's parts and partitions the output for writing.
        """
        keys = parts.select(*LINE_KEY).distinct()
        # Range partitioning reads its input twice. Shuffling first avoids rescanning the files.
        matched_lines = self.lines.read(matching=keys).hint("rebalance")
        stored_lines = matched_lines.withColumn("old_sale", F.struct(*_SALE_COLUMNS))
        old_sale = F.struct(
            *(F.max(f"old_sale.{name}") for name in _SALE_COLUMNS)
        ).alias("old_sale")
        partitioned = self.lines.by_range(
            parts.unionByName(stored_lines, allowMissingColumns=True), count
        )
        return combine_line_parts(partitioned, old_sale).withColumn(
            "week_start", line_week()
        )

    def _moved_sales(self, batch_id: int) -> DataFrame:
        """Return a batch's sales deltas, with ``sign`` 1 for additions and -1 for retractions."""
        sales = [(F.struct(*_SALE_COLUMNS), 1), (F.col("old_sale"), -1)]
        signed_sales = F.array(
            *(sale.withField("sign", F.lit(sign)) for sale, sign in sales)
        )
        changes = self.lines.changes(batch_id).select(
            "product_id", F.inline(signed_sales)
        )
        return changes.dropna(subset="week_start")

    def _revised_customers(self, batch_id: int) -> DataFrame:
        """Return each affected customer's new line count and the deltas to the weekly counts."""
        sales_deltas = self._moved_sales(batch_id)
        old_count = F.coalesce(F.sum("order_count"), F.lit(0))
        count_delta = F.sum("sign")
        weekly_delta = F.struct(
            (old_count + count_delta > 0).cast("long") - (old_count > 0).cast("long"),
            count_delta,
        )
        return (
            sales_deltas.unionByName(
                self.customers.read(matching=sales_deltas), allowMissingColumns=True
            )
            .groupBy(*CUSTOMER_KEY)
            .agg(
                (old_count + count_delta).alias("order_count"),
                weekly_delta.alias("gain"),
            )
            .withColumn("deleted", F.col("order_count") == 0)
        )

    def _revised_weeks(self, batch_id: int) -> DataFrame:
        count_deltas = self.customers.changes(batch_id).select(*WEEK_KEY, "gain.*")
        digits = exact_sums.to_digits(F.col("product_qty"), F.col("sign")).alias(
            "exact_units"
        )
        totals_and_deltas = (
            self.weekly.read(matching=count_deltas)
            .unionByName(count_deltas, allowMissingColumns=True)
            .unionByName(self._moved_sales(batch_id).select(*WEEK_KEY, digits), True)
        )
        return exact_sums.sum_digits_by_key(
            totals_and_deltas, WEEK_KEY, "exact_units", "customers", "order_count"
        ).select(
            "*",
            exact_sums.from_digits(F.col("exact_units")).alias("units"),
            (F.col("order_count") == 0).alias("deleted"),
        )


def _preaggregate_skewed_lines(parts: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Pre-aggregate skewed order lines and return the resulting parts with their row count.

    Sampling only affects where a line is aggregated, never the result.
    """
    key_hash = F.xxhash64(*LINE_KEY)
    sample = parts.select(key_hash.alias("line")).sample(
        _SAMPLED_MOVES / _CROWDED_MOVES, seed=0
    )
    skewed_keys = (
        sample.groupBy("line")
        .count()
        .filter(F.col("count") >= _SAMPLED_MOVES)
        .collect()
    )
    if not skewed_keys:
        return parts, count
    is_skewed = key_hash.isin([row["line"] for row in skewed_keys])
    reduced_parts = parts.filter(~is_skewed).unionByName(
        combine_line_parts(parts.filter(is_skewed))
    )
    return reduced_parts, reduced_parts.count()
