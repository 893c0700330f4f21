"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; some operators also read ``lang`` or ``source``.
Operators that return their input rows pass all other columns through, overwriting any named like an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it only needs to be installed on the driver, not on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
