"""NumPy kernels that Spark tasks run on their batches of sequences.

The package is pickled by value, so executors only need NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
