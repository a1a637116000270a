"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its `README.md` describes each operator.

Documents have nullable `doc_id` and `text` columns and may contain duplicates. Rows that match on
both columns get the same result, and different texts with the same ID are processed independently.
Extra columns may have any name; they are ignored, or passed through when documents are returned.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
