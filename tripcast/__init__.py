"""Spark pipelines that predict new travel-site users' first booking destination from their profiles and activity."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
