"""Operators that prepare a text corpus for training a language model.

Each operator accepts a DataFrame with arbitrary extra columns and adds its results as new columns,
overwriting any with the same names. `queries` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
