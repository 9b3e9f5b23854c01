"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
