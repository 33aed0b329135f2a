"""NumPy kernels that run inside Spark tasks, on one slice of an Arrow batch at a time.

These modules are pickled by value with the tasks that use them, so executors do not need this
package installed. They therefore must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
