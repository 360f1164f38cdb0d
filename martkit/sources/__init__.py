"""Inputs and outputs: Parquet tables, delimited files and published catalog tables."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
