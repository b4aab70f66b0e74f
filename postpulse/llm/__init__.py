"""Operators that prepare text corpora for training language models.

Functions of this package also run inside Spark's Python workers.  They are
sent there by value, so workers need numpy and the tokenizer libraries but not
this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
