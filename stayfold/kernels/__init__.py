"""NumPy routines that run inside Spark tasks.

These modules import nothing from the rest of the library and are pickled by value, so executors
need NumPy, pandas and PyArrow installed, but not this package.
"""

from pyspark import cloudpickle

from stayfold.kernels import blend, shapley, trees

for _module in (blend, shapley, trees):
    cloudpickle.register_pickle_by_value(_module)
