"""Operators that turn raw text, URLs and embeddings into training data for language models.

Spark partitions, joins and shuffles the rows; NumPy kernels work on bounded Arrow batches inside
the tasks. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need this subpackage installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
