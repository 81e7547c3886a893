"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases the same way. Rows with a null id are dropped. Rows are deduplicated
by id, keeping the maximum content value. Null text is treated as empty, and text is never
truncated. Extra columns are ignored, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
