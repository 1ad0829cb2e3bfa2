"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles to a copy of the value, including its code.

    Needed because broadcasts use plain pickle, which serialises classes by reference.
    """

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    return spark.sparkContext.broadcast(_PickleByValue(value))
