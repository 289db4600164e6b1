"""Tests for cross-product models: seasonal clustering, pooled trees and dormancy risk."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from stockcast.forecasting.dormancy import dormancy_risk
from stockcast.forecasting.pooled_trees import pooled_tree_backtest
from stockcast.forecasting.seasonality import cluster_demand_shapes
from stockcast.plans import demand
from stockcast.plans.inputs import Inputs
from stockcast.plans.sql import statement
from tests import tables
from tests.compare import assert_same_rows, query, collect_records


def area_under_curve(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_clustering_converges_and_is_deterministic(spark, medium_dir):
    effects = {}
    for row in query(f"{statement('seasonal_profiles')} ORDER BY 1, 2", medium_dir):
        effects.setdefault(row["product_id"], []).append(row["effect"])
    ids = [product_id for product_id, effect in effects.items() if any(effect)]
    shapes = np.array([effects[p] / np.linalg.norm(effects[p]) for p in ids])

    rows = collect_records(
        demand.cluster_demand_shapes(spark, medium_dir).orderBy("product_id")
    )
    assert [row["product_id"] for row in rows] == ids
    labels = np.array([row["cluster_id"] for row in rows]) - 1
    assert list(dict.fromkeys(labels)) == list(range(6))
    centroids = [shapes[labels == label].mean(axis=0) for label in range(6)]
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(ids)), labels]
    assert [row["distance"] for row in rows] == approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.99
    assert_same_rows(
        collect_records(demand.cluster_demand_shapes(spark, medium_dir)), rows
    )


@pytest.mark.parametrize("peaks", [1, 3, 6, 7])
def test_identical_shapes_share_a_cluster_and_no_cluster_is_empty(spark, peaks):
    units = {
        10 * peak + scale: np.resize(np.eye(13)[peak] * scale, 39) + np.arange(39)
        for peak in range(peaks)
        for scale in (3, 7)
    }
    rows = collect_records(
        cluster_demand_shapes(tables.series(spark, {**units, 999: np.arange(39)}))
    )
    assert {row["product_id"] for row in rows} == set(units)
    assert len({(row["product_id"] // 10, row["cluster_id"]) for row in rows}) == peaks
    assert {row["cluster_id"] for row in rows} == set(range(1, min(peaks, 6) + 1))


def test_pooled_trees_have_no_target_leakage(spark, medium_units):
    altered = {p: [*units[:-3], 500, 0, 500] for p, units in medium_units.items()}
    before, after = (
        collect_records(
            pooled_tree_backtest(tables.series(spark, units))
            .where(F.col("week_start") <= tables.monday(2))
            .drop("units")
        )
        for units in (medium_units, altered)
    )
    assert len(before) == 6 * len(medium_units)
    assert min(row["prediction"] for row in before) >= 0
    assert_same_rows(after, before)


@pytest.mark.parametrize("learner", [pooled_tree_backtest, cluster_demand_shapes])
def test_learner_output_is_independent_of_partitioning(
    spark, spark_settings, medium_units, learner
):
    series_df = tables.series(spark, medium_units)
    expected = collect_records(learner(series_df.repartition(2, "product_id")))
    spark_settings({"spark.sql.shuffle.partitions": 5})
    assert_same_rows(
        collect_records(learner(series_df.repartition(11, "product_id"))), expected
    )


def test_pooled_trees_learn_alternating_demand(spark):
    # High and low weeks alternate, so any mean of past weeks has an error of about 10.
    noise = np.random.default_rng(8).normal(size=(150, 60))
    units = {p: 30 + 10 * (-1) ** (np.arange(60) + p) + noise[p] for p in range(150)}
    rows = collect_records(pooled_tree_backtest(tables.series(spark, units)))
    assert np.mean([abs(row["prediction"] - row["units"]) for row in rows]) < 2


def test_pooled_trees_handle_single_constant_series(spark):
    rows = collect_records(pooled_tree_backtest(tables.series(spark, {1: [4] * 18})))
    assert [row["prediction"] for row in rows] == approx([4] * 8)


def test_pooled_trees_handle_infinite_quantity(spark):
    series_df = tables.series(
        spark, {1: np.arange(20) % 3, 2: [*range(10), np.inf, *range(9)]}
    )
    rows = collect_records(pooled_tree_backtest(series_df).where("product_id = 1"))
    assert len(rows) == 8 and all(0 < row["prediction"] < 2 for row in rows)


def test_dormancy_risk_meets_auc_and_brier_score_baselines(spark, medium_dir):
    ages_by_product = {}
    weekly_rows = query(statement("weekly_sales"), medium_dir)
    latest_week = max(row["week_start"] for row in weekly_rows)
    for row in weekly_rows:
        ages_by_product.setdefault(row["product_id"], []).append(
            (latest_week - row["week_start"]).days // 7
        )
    expected = {
        (p, sum(8 <= age <= 32 for age in ages), min(ages) >= 8)
        for p, ages in ages_by_product.items()
    }

    result_pdf = demand.dormancy_risk(spark, medium_dir).toPandas()
    labels = result_pdf["went_dormant"]
    risk = result_pdf.pop("risk")
    assert set(result_pdf.itertuples(index=False)) == {
        record for record in expected if record[1]
    }
    assert risk.between(0, 1).all()
    assert area_under_curve(risk, labels) >= area_under_curve(
        -result_pdf["active_weeks"], labels
    )
    assert ((risk - labels) ** 2).mean() < 0.85 * labels.var(ddof=0)


def test_dormancy_risk_ignores_holdout_weeks(spark, small_dir):
    weekly_df = Inputs(spark, small_dir).weekly()
    with_holdout, without_holdout = (
        collect_records(dormancy_risk(df).drop("went_dormant"))
        for df in (weekly_df, weekly_df.where("weeks_ago >= 8"))
    )
    assert_same_rows(without_holdout, with_holdout)


def test_dormancy_risk_uses_active_weeks_without_training_history(spark, tmp_path):
    data_dir = tables.write(
        tmp_path, movements=tables.sales({1: {0: 1, 8: 1, 9: 1}, 2: {8: 1}})
    )
    rows = demand.dormancy_risk(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 2, False, approx(1 / 45)),
        (2, 1, True, approx(1 / 5)),
    ]
