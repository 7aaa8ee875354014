"""Telemetry jobs for fleets of solar heating and cooling plants, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with their tasks.
# Executors then don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
