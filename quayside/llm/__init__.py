"""Operators that prepare a text corpus for language model training. See ``README.md`` in this folder for a guide.

Each operator reads only the columns passed to it by name, so other columns cannot collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
