"""Event-time analytics on price ticks, as Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

# Pickle by value so the array helpers used inside tasks are serialized with the task. Executors need
# numpy, pandas, pyarrow and protobuf, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
