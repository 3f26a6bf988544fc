"""Spark jobs that build features, diagnostics and automatic graders from graded essays."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need NumPy, pandas
# and PyArrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
