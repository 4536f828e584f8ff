"""Statistical models of demand and station temperatures."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
