"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with ``doc_id`` (a 64-bit integer) and ``text``. Unless its
docstring says otherwise, every operator follows these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Every input row produces its own result, including duplicates and rows with a null ``doc_id``.
- Other columns are never read, so their names cannot collide with output columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
