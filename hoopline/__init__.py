"""Spark jobs that turn saved basketball league pages into tables, reports and a playoff model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions used in Python tasks by value so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
