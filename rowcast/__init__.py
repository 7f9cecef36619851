"""Predictive analytics on Spark DataFrames.

``functions`` provides column expressions, ``sources`` reads tables, ``operators`` prepares features
and fits models on any DataFrame, ``plans`` applies them to business use cases, and ``streaming``
updates the results as new data arrives.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
