"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its functions travel to the executors
by value, so a cluster runs them without having the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
