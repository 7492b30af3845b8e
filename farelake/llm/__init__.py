"""Operators that prepare text for training language models.

Unless documented otherwise, an operator returns one row per input row, with the input columns plus
its output columns. An output column overwrites an input column of the same name; no other names are
reserved. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow batch code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
