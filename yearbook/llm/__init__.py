"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. See this package's ``README.md`` for the
operators, and `yearbook.llm.documents` for their shared edge-case handling.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
