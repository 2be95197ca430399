"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text``. All operators treat null text as an empty string,
process documents without truncation, and return an empty result for empty input. Operators that add columns
overwrite input columns with the same names; the others ignore unused columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
