"""Run and analyse Swiss-system tournaments in bulk on Apache Spark.

``operators`` contains DataFrame transformations, ``plans`` and ``streaming`` compose them into jobs over
directories of tables, ``sources`` reads and writes those tables and ``functions`` provides column helpers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
