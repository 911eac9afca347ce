"""Operators that prepare text corpora for training language models.

All operators read text from a ``text`` column and, where order matters, IDs from an integer ``doc_id`` column.
Scoring operators return one row per input row: the columns listed in ``keep`` (all by default), followed by the
result columns, which replace input columns of the same name. Filtering operators return exactly the input columns,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
