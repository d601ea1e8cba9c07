"""Operators that prepare text and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
