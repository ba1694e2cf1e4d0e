"""Small NumPy routines that run inside Spark tasks.

They import nothing else from this library and are pickled by value with each task, so executors need NumPy,
pandas and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
