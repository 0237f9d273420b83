"""Operators that turn a text corpus into training data for language models. See :mod:`.queries` for the jobs.

Operators that add columns overwrite existing columns of the same name and pass the rest through. All other operators
read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
