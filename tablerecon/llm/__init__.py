"""Operators that turn a raw corpus into training data for language models.

Each module contains one operator or shared helper, and ``queries`` applies the operators to a
directory of corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
