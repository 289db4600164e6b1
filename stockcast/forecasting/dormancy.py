"""Early warning for dead stock: estimate the probability that an active product stops selling."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize

logger = logging.getLogger(__name__)

# All features are week counts, so their combined cardinality is bounded regardless of data size.
_FEATURE_COLUMNS = (
    "observed_weeks",
    "active_weeks",
    "idle_weeks",
    "recent_weeks",
    "earlier_weeks",
)


def dormancy_risk(
    weekly_sales: DataFrame,
    horizon_weeks: int = 8,
    training_cutoffs: int = 4,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the predicted risk and actual outcome for products active ``horizon_weeks`` ago.

    A product is labelled dormant if it had no sales in the ``horizon_weeks`` after a cutoff. A
    logistic regression is trained on earlier cutoffs whose labels were known at scoring time, so
    the outcome window does not leak into ``risk``. If there is too little history to train on, the
    risk falls back to a baseline computed from the product's fraction of active weeks.

    ``training_cutoffs`` limits the training set to one row per active product for each of that many
    earlier cutoffs, ``horizon_weeks`` apart. ``weekly_sales`` must have a ``weeks_ago`` column.
    """
    cutoffs = [horizon_weeks * step for step in range(1, training_cutoffs + 2)]
    examples_df = _build_examples(
        weekly_sales, cutoffs, horizon_weeks, settings.rotation_lookback + 1
    )
    scoring_df = examples_df.filter(F.col("cutoff") == horizon_weeks)
    # Aggregate identical examples into sorted, weighted rows for fast, deterministic training.
    train_df = materialize(
        examples_df.filter(
            (F.col("cutoff") > horizon_weeks)
            & (F.col("observed_weeks") >= horizon_weeks)
        )
        .groupBy(*_FEATURE_COLUMNS, F.col("went_dormant").cast("double").alias("label"))
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS, "label")
    )
    risk = _no_sale_probability(horizon_weeks)
    if train_df.select("label").distinct().count() == 2:
        log_counts = map(F.log1p, ("idle_weeks", "recent_weeks", "earlier_weeks"))
        features = array_to_vector(
            F.array(F.log(risk / (1 - risk)), risk, "idle_weeks", *log_counts)
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.001, tol=1e-4, maxIter=30
        )
        model = estimator.fit(train_df.withColumn("features", features))
        scoring_df = model.transform(scoring_df.withColumn("features", features))
        risk = vector_to_array("probability")[1]
    else:
        logger.warning(
            "Too little history to learn from; dormancy risk goes by active weeks alone"
        )
    return scoring_df.select(
        "product_id", "active_weeks", "went_dormant", risk.alias("risk")
    )


def _build_examples(
    weekly_sales: DataFrame, cutoffs: list[int], horizon_weeks: int, lookback: int
) -> DataFrame:
    """Build a labelled row per cutoff and product with sales in the ``lookback`` weeks up to it."""
    age = F.col("weeks_ago") - F.col("cutoff")
    examples_df = materialize(
        weekly_sales.filter(F.col("weeks_ago") < max(cutoffs) + 2 * lookback)
        .select("product_id", "weeks_ago", F.explode(F.lit(cutoffs)).alias("cutoff"))
        .groupBy("product_id", "cutoff")
        .agg(
            F.count_if(age.between(0, lookback - 1)).alias("active_weeks"),
            F.min(F.when(age >= 0, age)).alias("idle_weeks"),
            F.count_if(age.between(0, horizon_weeks - 1)).alias("recent_weeks"),
            F.count_if(age.between(lookback, 2 * lookback - 1)).alias("earlier_weeks"),
            F.max("weeks_ago").alias("oldest_sale"),
            (F.count_if(age.between(-horizon_weeks, -1)) == 0).alias("went_dormant"),
        )
        .filter(F.col("active_weeks") > 0)
    )
    history_weeks = examples_df.agg(F.max("oldest_sale")).scalar() - F.col("cutoff") + 1
    return examples_df.withColumn(
        "observed_weeks", F.least(history_weeks, F.lit(lookback))
    )


def _no_sale_probability(weeks: int) -> Column:
    """Estimate the probability of no sales in the next ``weeks`` weeks from past activity."""
    return F.expr(f"""
        aggregate(sequence(observed_weeks + 1, observed_weeks + {weeks}), 1D,
                  (chance, week) -> chance * (1 - active_weeks / week))
    """)
