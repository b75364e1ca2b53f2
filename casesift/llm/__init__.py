"""Jobs that prepare a text corpus for training language models.

Each module defines operators, which take and return DataFrames, and a job that applies them to the
tables in a data directory. Nothing else in casesift depends on this package.

Unless documented otherwise, an operator that adds columns preserves all input rows and columns,
except that an added column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
