"""Vectorised Arrow kernels for the few steps that SQL would compute one cell at a time.

Spark handles partitioning, shuffling and aggregation; these functions only combine rows within a
batch. They import nothing from the rest of the package and are pickled by value with the task, so
executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
