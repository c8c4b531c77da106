"""Operators for preparing LLM training data from a raw text corpus.

Every operator takes a DataFrame and reads only its documented columns, so extra columns never
collide with internal ones. Results cover every input row: duplicate rows and null IDs are
preserved, null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
