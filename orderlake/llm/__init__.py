"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take DataFrames with the columns they document (``doc_id``, ``text``, ``source``, ...) and
ignore all others. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
