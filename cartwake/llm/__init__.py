"""Text preprocessing for LLM training: filtering, near-duplicate joins, vector search, data mixing and packing.

Every operator processes texts of any length without truncation, ignores extra columns, and returns an empty
result for empty input. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
