"""Operators for preparing language-model training text, each a Spark job.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each to the ``documents`` or ``pages`` table under a folder.
"""

import sys

from pyspark import cloudpickle

# Code that runs in Python workers travels with the tasks, so the workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
