"""Text corpus preparation for LLM training: identification, scoring, cleaning, deduplication and mixing.

The operators take documents as a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
