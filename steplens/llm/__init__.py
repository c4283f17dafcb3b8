"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with a ``text`` column, plus an integer ``doc_id`` if it compares documents. Unless
documented otherwise, an operator returns one row per input row, treats null text as empty, returns an empty result for
empty input, passes other columns through, and overwrites any input column that has the same name as an output column.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
