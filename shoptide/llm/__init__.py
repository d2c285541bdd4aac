"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning and shuffling; within each task, numpy processes size-bounded Arrow batches.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
