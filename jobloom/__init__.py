"""Collect, enrich and analyse job listings on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's task-side helpers by value so executors don't need jobloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
