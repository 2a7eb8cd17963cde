"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
