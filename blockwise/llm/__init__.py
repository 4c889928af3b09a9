"""Text-corpus operators: filtering, deduplication, search, tokenising and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so the package need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
