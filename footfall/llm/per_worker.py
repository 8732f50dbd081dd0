"""Cache objects that are expensive to build or worth keeping warm, with one instance per Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Source = TypeVar("Source")
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that lazily builds and caches ``factory(source)`` on each worker.

    ``source`` must be bounded in size. The object is cached in the broadcast value, which a worker reuses across
    tasks. A new worker, for example after executor loss, builds its own instance.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create
