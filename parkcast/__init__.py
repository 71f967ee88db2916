"""parkcast: car-park occupancy prediction on Apache Spark.

The library turns timestamped occupancy readings into calendar features,
exports and re-reads them as CSV, trains dense regression networks with
Adam across a cluster, saves and reloads the fitted models and scores
tables in batch or as streams. Every step is a DataFrame operation or a
Spark ML pipeline stage, so rows stay on the executors.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside Spark tasks (the
# network kernel, the feed parser) travel with the task by value, so
# executors need only PySpark, NumPy and PyArrow installed, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
