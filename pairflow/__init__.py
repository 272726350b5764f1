"""pairflow: key/value map, group and reduce jobs, typed-bytes payloads and
filesystem catalogs, expressed as Spark DataFrame plans.

User and library functions that run inside Python tasks are pickled by value,
so executors need no copy of this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
