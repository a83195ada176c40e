"""Text corpus preprocessing for language model training.

Operators take documents with `doc_id` and `text` columns and treat null text as empty. Row-wise
operators return the input rows with added columns, overwriting any with the same names. All other
operators read only their documented columns and return a fixed schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
