"""Fleet log analytics and rating models on Apache Spark.

The layers, from the bottom up:

- ``functions``: column expressions over log lines, rating lines and vectors
- ``plans``: skew-safe building blocks such as numbering, lookups and graph searches
- ``sources``: readers and writers for files, tables and models
- ``operators``: analyses implemented as DataFrame transformations
- ``jobs`` and ``streaming``: operators wired to inputs and outputs, safe to rerun
- ``queries``: predefined reports over a directory of Parquet tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
