"""Earnings calendars, exchange closures and market tables on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
