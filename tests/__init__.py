import sys

from pyspark import cloudpickle

# The tests' stand-ins run in tasks, whose processes cannot import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
