"""Preparing large text corpora: filtering, deduplication, scoring and tokenising.

Functions of this package run inside Spark tasks. They are shipped by value, so
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
