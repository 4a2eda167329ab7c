"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
