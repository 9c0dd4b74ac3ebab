"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have a long `doc_id` and a string `text`. Operators
read only the columns they specify, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
