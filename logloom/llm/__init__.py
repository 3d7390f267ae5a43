"""Prepares text for training language models: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library imports this package. ``logloom.llm.jobs`` applies its operators to a directory
of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
