"""Equity-market tables and research reports, built from landed feed files with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy and pandas UDFs by value so that this package does not need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
