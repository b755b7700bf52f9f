"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value and its class definitions once to each Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@dataclass
class _PickleByValue:
    """Serializes a value with cloudpickle, since Spark broadcasts pickle classes by reference."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
