"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with its general interface, and a job
``(spark, data_dir)`` that applies it to a whole landed table.
"""

import sys

from pyspark import cloudpickle

# Executors need not have the package installed: functions sent to them carry their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
