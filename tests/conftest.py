"""Fixtures shared by all tests."""

import os
from datetime import datetime

import numpy as np
import pytest

from stockcast.plans.sql import statement
from stockcast.session import build_session
from tests import tables
from tests.compare import query


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use fixed names, because an existing session keeps the directories it started with.
    checkpoint_dir, event_log_dir = (
        tmp_path_factory.getbasetemp() / name for name in ("shared", "events")
    )
    for directory in (checkpoint_dir, event_log_dir):
        directory.mkdir(exist_ok=True)
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "400",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def spark_settings(spark):
    """Override Spark settings for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return os.path.join(sample_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return os.path.join(sample_root, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("messy"), **tables.generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def brief_dir(tmp_path_factory):
    """Write nine weeks of history, plus a single sale months later that shifts every window."""
    rows_by_table = tables.generate_dirty_tables(seed=11, weeks=9, moves=400)
    rows_by_table["movements"].append(
        (2**56, 1, "LATE", 999, 1, 1, 1.0, datetime(2023, 4, 20))
    )
    return tables.write(tmp_path_factory.mktemp("brief"), **rows_by_table)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def medium_units(medium_dir):
    """Return each fast mover's demand series in the medium dataset, computed without Spark."""
    rows = query(statement("demand_series"), medium_dir)
    return {row["product_id"]: np.array(row["train"] + row["holdout"]) for row in rows}
