"""kelvin: Spark-native operators for keyed sensor readings and text lines.

Every operator is a plain function from DataFrame to DataFrame, so it composes
with ``df.transform`` and runs the same way on a laptop and on a cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs,
# mapInPandas) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
