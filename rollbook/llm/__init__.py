"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a ``text`` column, plus a ``doc_id`` where a unique identifier is needed.
Per-document operators return the input rows with added columns, overwriting any input column of the same
name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
