"""wordloom: text features and word-vector queries as Spark DataFrame jobs.

Python functions that run inside Spark tasks (the few Arrow-batched pandas
UDFs of this package) are shipped to the executors by value, so the package
only has to be importable where the application starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
