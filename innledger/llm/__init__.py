"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text``, processes
texts in full, treats null text as empty and ignores all other columns. Offsets are zero-based code
point indices, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
