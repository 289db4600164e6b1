"""Tests for passthrough columns in feature row generation."""

from pyspark.sql import functions as F

from stockcast.operators.features import with_feature_rows
from tests import tables
from tests.compare import index_by_key, collect_records


def test_nested_passthrough_columns_are_not_grouping_keys(spark, capsys):
    series_df = tables.series(spark, {1: range(20), 2: [3] * 20})
    extra_col = F.when(F.col("product_id") == 1, F.reverse("units"))
    actual_df = with_feature_rows(series_df.withColumn("extra", extra_col))
    actual_df.explain("formatted")
    key_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")
    ]
    assert key_lines and not any("extra" in line for line in key_lines)
    expected_df = with_feature_rows(series_df).withColumn("extra", extra_col)
    assert index_by_key(collect_records(actual_df), "product_id") == index_by_key(
        collect_records(expected_df), "product_id"
    )
