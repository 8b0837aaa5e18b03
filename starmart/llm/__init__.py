"""Text corpus preparation for language model training: scoring, deduplication, search, mixing and packing.

Spark handles all partitioning and shuffling, and tasks process their partitions with NumPy and Arrow.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
