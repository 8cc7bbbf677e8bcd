"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Those that
add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
