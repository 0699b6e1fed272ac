"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, words are delimited by ASCII
whitespace, null text is treated as empty, and columns that an operator doesn't reference are ignored.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
