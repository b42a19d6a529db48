"""Text corpus preparation for LLM training: filtering, deduplication, tokenization, packing, sharding and archiving.

Operators take DataFrames. Those that add columns overwrite existing columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Serialize this subpackage's functions with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
