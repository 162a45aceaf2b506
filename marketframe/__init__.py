"""marketframe: point-in-time financial time-series analytics on Apache Spark.

Daily price bars and revised macroeconomic releases become feature tables for
many symbols at once. Every transform is a lazy ``DataFrame -> DataFrame``
function; jobs in :mod:`marketframe.plans` read landed tables from a folder,
chain the transforms and, where a job owns a table, write it to the catalog.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Grouped pandas steps run in Python workers. Pickling this package's
# functions by value lets them run on executors where the package is not
# installed, as when a job is started from a source checkout.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
