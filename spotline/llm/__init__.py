"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, search, tokens.

Functions of this subpackage that run inside tasks are pickled by value, so
executors need numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
