"""Text embedding and vector search as Spark jobs.

See `vicinage.api` for the high-level API and the README for the other packages.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
