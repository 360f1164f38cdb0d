"""Preparation of web-scale text for training language models.

Each module holds one operator: a function over DataFrames with its own parameters, and a
``*_job(spark, base_dir)`` function that applies it to the tables under ``base_dir``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
