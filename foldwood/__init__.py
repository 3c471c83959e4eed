"""Foldwood prepares labelled tables, trains classifiers on them and evaluates the results on Spark.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` reusable
DataFrame transformations, ``jobs`` end-to-end batch jobs, ``streaming`` streaming jobs, and
``plans`` named queries over a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
