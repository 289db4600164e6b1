"""Clean the product master and join its labels to results."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.rules import first_match
from stockcast.settings import DEFAULTS, REVIEW_LABEL, Settings
from stockcast.storage import materialize

VERDICT_KEPT = "kept"


def clean_products(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop rows that are invalid for purchasing and repair implausible values in the rest.

    Duplicate rows and duplicate IDs are kept, and extra columns pass through.
    """
    is_rejected = reduce(operator.or_, _rejection_rules(settings).values())
    repaired_columns = {
        name: F.when(condition, replacement).otherwise(F.col(name))
        for name, (condition, replacement) in _repair_rules(settings).items()
    }
    return products.filter(~is_rejected).withColumns(repaired_columns)


def assess_products(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a validation ``verdict`` to every master row and flag repaired rows as ``adjusted``.

    Valid rows contain their repaired values; rejected rows keep their raw values.
    """
    is_valid = F.col("verdict") == VERDICT_KEPT
    repair_rules = _repair_rules(settings)
    needs_repair = reduce(
        operator.or_, [condition for condition, _ in repair_rules.values()]
    )
    repaired_columns = {
        name: F.when(is_valid & condition, replacement).otherwise(F.col(name))
        for name, (condition, replacement) in repair_rules.items()
    }
    assessed = products.withColumn(
        "verdict", first_match(_rejection_rules(settings), VERDICT_KEPT)
    )
    return assessed.withColumns(
        {**repaired_columns, "adjusted": is_valid & needs_repair}
    )


def has_usable_labels() -> Column:
    """Return whether a master row's code and description are both present and not placeholders."""
    has_code, has_description = (
        F.col(name).isNotNull() & ~F.col(name).isin("", REVIEW_LABEL)
        for name in ("default_code", "description")
    )
    return has_code & has_description


def product_labels(master: DataFrame) -> DataFrame:
    """Materialize a product lookup table with ``code``, ``description`` and a ``usable`` flag."""
    return materialize(
        master.select(
            "product_id",
            F.spark_partition_id().alias("part"),
            F.col("default_code").alias("code"),
            "description",
            has_usable_labels().alias("usable"),
        )
    )


def attach_product_labels(
    df: DataFrame, labels: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``code`` and ``description``, producing one row per match in ``product_labels``.

    The master does not enforce unique IDs, so it can be heavily skewed. The join key is therefore
    salted with the master's partition ID: each row is replicated once per partition containing
    its product, which limits the labels for any one join key to the size of a partition.
    """
    salted_keys = labels.select("product_id", "part").distinct()
    labelled = df.join(salted_keys, "product_id", how).join(
        labels, salted_keys.columns, how
    )
    return labelled.drop("part", "usable")


def _rejection_rules(settings: Settings) -> dict[str, Column]:
    return {
        "no_code": F.isnull("default_code"),
        "no_vendor": F.isnull("vendor_id"),
        "no_multiple": F.isnull("multiple"),
        "no_lead_time": F.isnull("sale_delay"),
        "long_lead_time": F.col("sale_delay") > settings.max_lead_days,
    }


def _repair_rules(settings: Settings) -> dict[str, tuple[Column, float]]:
    """Map each repairable column to its repair condition and replacement value."""
    return {
        "sale_delay": (
            F.col("sale_delay") <= settings.short_lead_days,
            settings.default_lead_days,
        ),
        "multiple": (F.col("multiple") == 0, 1.0),
    }
