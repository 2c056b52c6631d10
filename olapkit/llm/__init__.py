"""Operators that turn raw documents into training data for language models.

Functions that run in Python workers are sent there by value, so executors need the libraries
they use (numpy, pyarrow) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
