"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. `jobs`
runs them over a directory of tables. See README.md in this directory for details of each method.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
