"""Preparation of training text: language, duplicates, contamination, mixing, sharding and more.

Every module holds one operator over DataFrames and the job that applies it to the landed
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's code with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
