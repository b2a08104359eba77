"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a dataset.
"""

import sys

from pyspark import cloudpickle

from stargauge import errors

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
