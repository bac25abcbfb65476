"""Keyed streams and changelog tables on Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side Python functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
