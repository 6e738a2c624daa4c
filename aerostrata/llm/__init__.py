"""Operators that prepare text corpora for training language models.

Operators take and return DataFrames. An output column overwrites any input column with the same name. All other
input columns are preserved, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
