"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Workers get this code with each task, so a cluster needs no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
