"""Small NumPy kernels that run inside Spark tasks on pre-partitioned rows.

They import nothing from the rest of the package and are pickled by value, so executors do not need
the package installed.
"""

from pyspark import cloudpickle

from wakeline.kernels import networks, passages, thinning

for _module in (networks, passages, thinning):
    cloudpickle.register_pickle_by_value(_module)
