"""Tests for query plan properties that determine scalability on a large cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockcast import storage
from stockcast.forecasting import tournament
from stockcast.operators.panel import UNITS_AND_CUSTOMERS, fitting_task_count
from stockcast.operators.products import attach_product_labels, product_labels
from stockcast.plans import forecasts, sales
from stockcast.plans.inputs import Inputs
from tests.activity import watch


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_rotation_pushes_filters_prunes_columns_and_shuffles_movements_once(
    spark, small_dir, plan
):
    main_plan = plan(sales.rotation_classes(spark, small_dir)).split(
        "===== Subqueries"
    )[0]
    assert (
        "PushedFilters: [IsNotNull(so), IsNotNull(customer_id), IsNotNull(product_id)]"
        in main_plan
    )
    assert not any(column in main_plan for column in ("src_row", "mov_id", "wh_id"))
    assert main_plan.count(") Exchange") == 2


def test_tournament_is_one_stage_that_runs_each_solver_once_per_fit(
    spark, small_dir, plan
):
    plan_text = plan(
        tournament.forecast_demand(Inputs(spark, small_dir).series(UNITS_AND_CUSTOMERS))
    )
    assert plan_text.count(") Exchange") == 1 and "Join" not in plan_text
    assert plan_text.count(") ArrowEvalPython") == 2 and plan_text.count("fit(") == 6


@pytest.mark.parametrize("products", [30_000, 300_000, 2_000_000])
def test_products_per_fitting_task_are_bounded(spark, products):
    assert products / fitting_task_count(spark, products) <= 2_500


def test_fast_forecast_uses_no_python_udfs(spark, small_dir, plan):
    assert "Python" not in plan(forecasts.forecast_demand_fast(spark, small_dir))


def test_top_products_use_partial_window_group_limit(spark, small_dir, plan):
    assert "row_number(), 21, Partial" in plan(
        sales.top_products_per_warehouse(spark, small_dir)
    )


def test_skewed_master_join_key_is_spread_across_partitions(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    master_df = spark.range(6400, numPartitions=32).selectExpr(
        "1L AS product_id", "'P1' AS default_code", "'Anvil' AS description"
    )
    labelled_df = attach_product_labels(
        spark.range(3).toDF("product_id"), product_labels(master_df)
    )
    partition_sizes = [
        row[1] for row in labelled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6402 and max(partition_sizes) < 6400 / 3


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in storage.materialize_table(spark.range(3)).inputFiles()
    )
    assert storage.materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_with_metrics_scans_input_once(spark, small_dir):
    movements_df = Inputs(spark, small_dir).table("movements")
    with watch(spark) as activity:
        stored_df, metrics = storage.materialize_with_metrics(
            movements_df, rows=F.count("*")
        )
    assert activity.rows_read(small_dir) == metrics["rows"] == stored_df.count()
    assert storage.materialize_with_metrics(movements_df.limit(0), last=F.max("so"))[
        1
    ] == {"last": None}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.resolve_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
