"""Domain-agnostic DataFrame operators that tolerate key skew."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
