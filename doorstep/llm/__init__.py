"""Operators that turn a web crawl into training data for language models.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Per-document operators
add their columns to the input, replacing any of the same name. Cross-document operators return only
their own columns. Nothing else in ``doorstep`` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
