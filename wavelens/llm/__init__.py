"""Preparation of text corpora and embeddings for training: dedup, decontamination, filters, tokens, search.

Functions that run in Spark tasks are sent to the executors by value, so
workers need numpy, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
