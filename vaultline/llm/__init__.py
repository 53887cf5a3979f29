"""Preparing text and vectors for language-model training: deduplication, filtering, token counts, packing, search.

Every operator takes and returns Spark DataFrames.  Python code that runs in
tasks is pickled by value, so the executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
