"""Staffing norms for districts, computed on Apache Spark.

The library builds features from raw regional tables, models the expected headcount for a district's
size and workload (its *norm*), and reports staffing surpluses and deficits.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
