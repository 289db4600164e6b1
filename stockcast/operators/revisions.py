"""Product master revisions: incremental upserts and SCD Type 2 parameter history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.operators.ordering import slice_by_range
from stockcast.operators.products import clean_products
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.batch_tables import BatchTable, PartitionedUpsertTable
from stockcast.sources.schemas import PRODUCT_REVISIONS, PRODUCTS

TRACKED_PARAMETERS = ("vendor_id", "multiple", "sale_delay")


def latest_revisions(
    revisions: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Return the latest revision per key by ``exported_at``, breaking ties by highest ``rev_id``."""
    value_columns = [name for name in revisions.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct("exported_at", "rev_id"))
    return (
        revisions.filter(F.isnotnull("product_id"))
        .groupBy(*keys)
        .agg(latest.alias("winner"))
        .select(*keys, "winner.*")
    )


class ProductMaster:
    """The persisted, cleaned product master, updated incrementally from batches of revisions.

    Each product's latest revision is retained even if cleaning rejects it, so a late-arriving
    older revision can neither overwrite a newer one nor restore a removed product.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._initial = BatchTable(spark, f"{path}/initial", PRODUCTS)
        self._winners = PartitionedUpsertTable(
            spark, f"{path}/revised", PRODUCT_REVISIONS, ["product_id"]
        )
        self._settings = settings

    def load(self, products: DataFrame) -> None:
        """Clean and store the initial snapshot of the master, unless it is already loaded."""
        self._initial.append(clean_products(products, self._settings), 0)

    def merge(self, revisions: DataFrame, batch_id: int) -> None:
        """Upsert a batch of revisions, writing only the products in that batch."""
        existing = self._winners.read(matching=revisions.select("product_id"))
        self._winners.upsert(
            latest_revisions(revisions.unionByName(existing)), batch_id
        )

    def catch_up(self, revisions: DataFrame, last_rev_id: int) -> None:
        """Merge the revisions appended since the last merge, up to ``last_rev_id``."""
        self.merge(
            revisions.filter(self._winners.pending("rev_id", last_rev_id)), last_rev_id
        )

    def read(self) -> DataFrame:
        """Return the current master. ``rev_id`` is null for rows that have never been revised."""
        latest = self._winners.read()
        unrevised = self._initial.read().join(latest, "product_id", "left_anti")
        revised = clean_products(latest, self._settings).select(*PRODUCTS, "rev_id")
        return revised.unionByName(unrevised, allowMissingColumns=True)


def parameter_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of raw ``TRACKED_PARAMETERS``, one row per product and version.

    The number of revisions per product is unbounded, so changes are detected within range
    partitions (slices). Only one summary row per slice is then compared across the whole product.
    """
    sliced = slice_by_range(
        latest_revisions(revisions, ("product_id", "exported_at")).select(
            "product_id",
            "exported_at",
            "rev_id",
            F.struct(*TRACKED_PARAMETERS).alias("terms"),
        ),
        "product_id",
        "exported_at",
    )
    slice_window = Window.partitionBy("product_id", "slice").orderBy("exported_at")
    change_points = sliced.withColumn(
        "before", F.lag("terms").over(slice_window)
    ).filter(~F.col("terms").eqNullSafe(F.col("before")))
    version_no = F.col("earlier_versions") + F.row_number().over(slice_window)
    return (
        change_points.join(_link_slices(change_points), ["product_id", "slice"])
        .filter(F.isnotnull("before") | ~F.col("carries_on"))
        .select(
            "product_id",
            version_no.cast("int").alias("version_no"),
            "rev_id",
            "terms.*",
            F.col("exported_at").alias("valid_from"),
            F.coalesce(
                F.lead("exported_at").over(slice_window), "next_version_from"
            ).alias("valid_to"),
        )
    )


def _link_slices(change_points: DataFrame) -> DataFrame:
    """Compute version boundary metadata for each product and slice.

    ``carries_on`` flags a slice that continues the previous slice's last version,
    ``earlier_versions`` counts the versions started in earlier slices, and ``next_version_from``
    is the start of the first new version in a later slice.
    """
    slice_stats = change_points.groupBy("product_id", "slice").agg(
        F.count("*").alias("starts"),
        F.min_by("terms", "exported_at").alias("first_terms"),
        F.max_by("terms", "exported_at").alias("last_terms"),
        F.min("exported_at").alias("first_start"),
        F.min(F.when(F.isnotnull("before"), F.col("exported_at"))).alias(
            "second_start"
        ),
    )
    product_window = Window.partitionBy("product_id").orderBy("slice")
    is_continuation = F.col("carries_on")
    num_versions = F.col("starts") - is_continuation.cast("int")
    first_version_from = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    later_slices = product_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return slice_stats.withColumn(
        "carries_on",
        F.col("first_terms").eqNullSafe(F.lag("last_terms").over(product_window)),
    ).select(
        "product_id",
        "slice",
        is_continuation,
        (F.sum(num_versions).over(product_window) - num_versions).alias(
            "earlier_versions"
        ),
        F.min(first_version_from).over(later_slices).alias("next_version_from"),
    )
