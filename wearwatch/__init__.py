"""Predictive maintenance for machine fleets, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the NumPy helpers with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
