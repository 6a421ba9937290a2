"""Batchyard: retail analytics and general-purpose batch jobs on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` end-to-end batch jobs and ``streaming`` streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package need not be installed on the executors.
# They should reference functions directly, since referencing a module serializes all of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
