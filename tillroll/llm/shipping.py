"""Serialize this package's code with its jobs, so it need not be installed on executors."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def enable_pickle_by_value() -> None:
    """Register the package's functions and classes to be pickled by value, not by reference."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions.

    A plain Spark broadcast would only pickle the classes by reference.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))
