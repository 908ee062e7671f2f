"""Operators for preparing text corpora that language models are trained on.

Functions that run in Spark's Python workers are pickled by value, so executors
need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
