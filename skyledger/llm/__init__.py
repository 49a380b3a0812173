"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and packing.

Operators take DataFrames with ``doc_id`` and ``text`` unless documented otherwise. All of them follow these rules:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Only the documented input columns are read, so other columns may have any name. Operators that return
  input rows pass those columns through unchanged.

Each operator's docstring describes how it handles null ids, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
