"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators ignore all other
columns; operators that filter or rewrite documents preserve all input columns, regardless of
their names. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
