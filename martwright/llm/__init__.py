"""Operators that prepare a text corpus for training a language model.

Each module defines one DataFrame operator, and ``jobs`` applies them to stored tables. Unless
documented otherwise, an operator preserves all input rows (including duplicates) and columns, and
adds one output column. That column replaces any of the same name, and no other name is reserved.
Texts are processed in full, null text is treated as empty, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
