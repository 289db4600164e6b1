"""Tests for column expressions against hand-calculated values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from stockcast.functions import numbers, series, weeks
from stockcast.operators.features import add_features
from stockcast.operators.panel import to_panel
from stockcast.operators.rotation import classify_rotation
from tests import tables

UNITS = [10.0, 0.0, 20.0, 0.0, 30.0]


@pytest.fixture
def apply(spark):
    def evaluate(function, values):
        return list(
            spark.range(1).select(*[function(F.lit(value)) for value in values]).first()
        )

    return evaluate


@pytest.mark.parametrize(
    ("moment", "true_week", "legacy_week"),
    [
        ("2024-06-10 00:00:00", date(2024, 6, 10), date(2024, 6, 10)),
        ("2024-06-16 23:59:59.999999", date(2024, 6, 10), date(2024, 6, 10)),
        ("2024-12-30", date(2024, 12, 30), date(2024, 1, 1)),
        ("2025-01-01", date(2024, 12, 30), date(2024, 12, 30)),
        ("2023-01-01", date(2022, 12, 26), date(2023, 12, 25)),
        ("2021-01-01", date(2020, 12, 28), date(2022, 1, 3)),
    ],
)
def test_week_keys(spark, moment, true_week, legacy_week):
    moment = F.lit(moment).cast("timestamp_ntz")
    row = (
        spark.range(1)
        .select(weeks.week_start(moment), weeks.legacy_week_start(moment))
        .first()
    )
    assert tuple(row) == (true_week, legacy_week)


@pytest.mark.parametrize(
    ("lookback", "expected"), [(24, 2), (63, 4), (64, 5), (200, 6)]
)
def test_counts_distinct_recent_weeks_for_any_lookback(spark, lookback, expected):
    ages_df = spark.range(1).select(
        F.explode(F.lit([0, 0, 24, 25, 63, 64, 128, 201])).alias("age")
    )
    assert ages_df.agg(weeks.count_recent_weeks("age", lookback)).first()[0] == expected


def test_class_thresholds(apply):
    assert apply(classify_rotation, [None, 0, 1, 2, 4, 5, 10, 11]) == list("DDDCCBBA")


def test_rounds_half_to_even(apply):
    rounded = apply(
        lambda value: numbers.round_half_even(value, 1), [0.25, 0.75, -1.25, -0.01]
    )
    assert list(map(str, rounded)) == ["0.2", "0.8", "-1.2", "0.0"]


def test_published_quantities_are_never_negative(apply):
    assert apply(numbers.published_quantity, [-3.0, math.nan, 2.5]) == [0.0, 0.0, 2.5]


def test_series_summaries(apply):
    assert apply(lambda units: series.tail_mean(units, 4), [UNITS, [1.0, 2.0]]) == [
        12.5,
        1.5,
    ]
    levels = apply(
        lambda units: series.smoothed_level(units, 2 / 9), [UNITS, [2.25] * 30]
    )
    assert levels == [approx(13.014784), 2.25]


def test_lag_features_use_only_prior_weeks(spark):
    rows = (
        add_features(to_panel(tables.series(spark, {1: UNITS})))
        .orderBy("week_start")
        .collect()
    )
    assert [row.ewm_4 for row in rows] == approx([None, 10, 3.75, 12.040816, 6.507353])
    assert [row.rolling_4 for row in rows] == [None, None, None, None, 7.5]
