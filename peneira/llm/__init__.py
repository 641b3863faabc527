"""Operators that prepare text corpora for training language models.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Other columns pass
through regardless of name, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
