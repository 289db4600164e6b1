"""Inventory rotation analysis and demand forecasting on Spark."""

import sys

from pyspark import cloudpickle

from stockcast.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Serialize the few functions that run in Python workers by value, so the package does
# not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
