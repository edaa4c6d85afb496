"""Spark pipeline for haul truck fleet fuel estimation, from raw telemetry files to quality-gated models."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
