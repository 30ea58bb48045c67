"""Sending objects of this package to workers that do not have it installed."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _WithItsClass:
    """Pickles as ``content``, along with the code of the classes it is made of.

    Spark pickles broadcasts by reference: a worker would look up the classes in
    the package, which only the driver has for certain.
    """

    def __init__(self, content: Any):
        self.content = content

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


class _BuiltThere:
    """Pickles as the call ``build(*args)``, which is made where it is unpickled."""

    def __init__(self, build: Callable, *args: Any):
        self.build, self.args = build, args

    def __reduce__(self):
        return operator.call, (_WithItsClass(self.build), *self.args)


def to_workers(spark: SparkSession, content: Any) -> Broadcast:
    """Broadcast ``content``; ``value`` gives it back, once per worker."""
    return spark.sparkContext.broadcast(_WithItsClass(content))


def built_by_workers(spark: SparkSession, build: Callable, *args: Any) -> Broadcast:
    """Broadcast a recipe: ``value`` is ``build(*args)``, made once per worker and never here."""
    return spark.sparkContext.broadcast(_BuiltThere(build, *args))
