"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` (long) and ``text``; other columns are ignored or passed
through. A column added by an operator replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
