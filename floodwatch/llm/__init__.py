"""Preparing text corpora for language-model training: filtering, de-duplication, tokens, packing.

Every operator takes a DataFrame with an integer id column (``doc_id`` or
``vec_id``) and its payload column, ignores other columns, and returns a new
DataFrame. Functions that run in Python workers are pickled by value, so the
workers need only the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
