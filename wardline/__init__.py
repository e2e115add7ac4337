"""Wardline: build a validated feature table and a readmission model from raw hospital tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with the task.
# Executors need numpy and pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
