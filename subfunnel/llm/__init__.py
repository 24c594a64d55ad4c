"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the job, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
