"""Validated and preprocessed job inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators.panel import UNITS, collect_series
from stockcast.operators.products import clean_products, product_labels
from stockcast.operators.sales import (
    order_lines_with_age,
    weekly_sales_with_age,
    line_sales,
)
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``data_dir`` and the datasets derived from them."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read a raw table and validate it against its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def master(self) -> DataFrame:
        """Return the cleaned product master."""
        return clean_products(self.table("products"), self.settings)

    def labels(self) -> DataFrame:
        """Return product labels from the cleaned product master."""
        return product_labels(self.master())

    def lines(self) -> DataFrame:
        """Return order lines with a ``weeks_ago`` column."""
        return order_lines_with_age(self.table("movements"), self.settings)

    def sales(self) -> DataFrame:
        """Return sales with ``weeks_ago`` at the cheapest grain the rotation operators accept."""
        return self.weekly() if self.settings.legacy else line_sales(self.lines())

    def weekly(self) -> DataFrame:
        """Return weekly sales with a ``weeks_ago`` column."""
        return weekly_sales_with_age(self.table("movements"), self.settings)

    def series(self, measures: Sequence[str] = UNITS) -> DataFrame:
        """Return the demand time series for each fast mover."""
        return collect_series(self.weekly(), measures, self.settings)
