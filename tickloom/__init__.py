"""Batch and streaming analytics for market quotes on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
