"""Candlestick feeds, indicators and signals on Spark, with shared logic for batch and streaming jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
