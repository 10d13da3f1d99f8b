"""Text corpus preprocessing for language model training.

Operators take DataFrames and column names; `queries` applies each operator to a directory of
tables. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
