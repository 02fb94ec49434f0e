"""Forecast the first months of sales for products with no sales history, using Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers used inside tasks by value, so executors need
# numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
