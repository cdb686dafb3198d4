"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Operators read the columns they document and ignore all others, regardless of name. Those that filter or rewrite a
table preserve its columns. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
