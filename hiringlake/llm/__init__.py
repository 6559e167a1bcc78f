"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators follow these conventions:

- They read ``doc_id`` and ``text``. Other columns may have any name and do not affect the result.
- Rows with a null ``doc_id`` are dropped. Null text is treated as an empty string.
- Rows with the same ``doc_id`` and text represent one document. They are not deduplicated against
  each other, and each receives that document's result.
- Different texts with the same ``doc_id`` are parts of one document. Each row is scored, chunked
  and encoded separately, but near-duplicate, contamination and mixing filters keep or drop them
  together.
- Texts are never truncated, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
