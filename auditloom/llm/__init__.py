"""Operators that turn a large text corpus into training data for language models.

The operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless stated otherwise,
null text is treated as empty, and words are delimited by ASCII whitespace. Nothing else in the library depends on this
package. See ``README.md`` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
