"""Preprocess text corpora for language model training. See this package's README.md for the list of operators.

All operators process texts in full, without truncation, and return no rows for empty input.
"""

from pyspark import cloudpickle

import wardline

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(wardline)
