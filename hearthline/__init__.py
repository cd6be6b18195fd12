"""Housing-market analytics on Spark: from monthly property extracts to dashboard tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
