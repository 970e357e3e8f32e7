"""Compute daily sentiment indices from stock-forum posts with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
