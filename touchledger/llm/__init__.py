"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
standard corpus tables; the other modules accept your own DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
