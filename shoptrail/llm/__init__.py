"""Operators that turn a corpus of documents into training data for language models.

Task code is pickled by value, so executors need the third-party libraries but not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
