"""Preparing text corpora for language-model training, on Spark at corpus scale."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, which then need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
