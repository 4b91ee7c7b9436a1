"""Text preprocessing for language model training: filtering, deduplication and encoding.

Operators take DataFrames. Documents have an integer ``doc_id`` and a string ``text``. Other
columns pass through unchanged, unless overwritten by an output column of the same name. Empty
input always produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
