"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` for cross-document operations.
It returns the same rows with its output columns added. Other columns pass through unchanged, except that a column
with the same name as an output column is replaced. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
