"""Streaming jobs. Each pairs a stream backed by Spark's state store with a handler that writes each micro-batch."""

import sys

from pyspark import cloudpickle

# Pickle the small state update functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
