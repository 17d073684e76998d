"""Operators that prepare training data for language models. Nothing else in the library depends on them."""

from pyspark import cloudpickle

import stocktake

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(stocktake)
