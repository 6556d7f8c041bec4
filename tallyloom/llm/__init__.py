"""Operators that turn a raw corpus into training data for language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns
may have any name. Reporting operators ignore those columns, and filters pass them through
unchanged. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
