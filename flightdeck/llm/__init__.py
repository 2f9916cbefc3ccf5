"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors by value, which then need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
