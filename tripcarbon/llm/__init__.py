"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and some operators
also require ``lang`` or ``source``. When an operator adds columns, it overwrites input columns with the
same names and passes all others through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
