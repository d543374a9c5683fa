"""Models trained on bars. Unlike most operators, these trigger Spark jobs during fitting."""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
