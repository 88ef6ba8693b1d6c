"""Load voting-machine logs with Spark and study the time between votes."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so the package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
