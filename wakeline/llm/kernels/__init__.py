"""Array kernels that run inside Spark tasks on blocks of rows.

They import nothing from the rest of the library and are pickled by value, so executors do not need
the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
