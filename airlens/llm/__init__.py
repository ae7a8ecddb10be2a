"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
