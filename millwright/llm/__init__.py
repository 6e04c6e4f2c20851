"""Operators that prepare text corpora for training language models.

They take documents as a DataFrame with a long ``doc_id`` and a string ``text``. Each id identifies one
text, but duplicate rows are allowed. Null text is treated as empty, and text is never truncated.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
