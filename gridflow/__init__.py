"""Visitor-flow analytics on Spark, from an operator's CSV deliveries to exports, reports, maps and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
