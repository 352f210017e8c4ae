"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame.  Text work that SQL
functions cannot express runs as Arrow batches inside Spark tasks; grouping,
joins and orderings are Spark's.

The functions that run inside tasks are pickled by value, so executors need
pyarrow and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
