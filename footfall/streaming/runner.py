"""Write a stream to a store, applying each micro-batch exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.sinks.store import Revision, Store
from footfall.sources.feeds import Feeds

log = logging.getLogger(__name__)


def follow(
    feeds: Feeds,
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Revision], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch of ``stream`` to ``store`` as one revision.

    The batch ID is committed along with the data, which makes writes idempotent. If the job stops before Spark
    checkpoints the batch as complete, the replayed batch is detected and not applied again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_id", -1):
            # A replayed batch must still be evaluated, or Spark's state store would miss its rows.
            batch.write.format("noop").mode("append").save()
            return
        with store.revise(batch_id=batch_id) as revision:
            process_batch(batch, revision)
        log.info("Applied batch %d in %s", batch_id, revision.folder.path)

    checkpoint = store.root / "_progress"
    if "batch_id" in store.notes and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint.path} is missing, so the stream cannot tell which files the store holds"
        )
    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=feeds.poll_every)
        if feeds.poll_every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()
