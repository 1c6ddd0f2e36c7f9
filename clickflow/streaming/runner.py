"""Run streaming queries to completion or continuously, always checkpointed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Trigger:
    """How a job is driven: drain the backlog and stop, or run on an interval."""

    available_now: bool = True
    interval: str | None = None

    @staticmethod
    def backlog() -> "Trigger":
        return Trigger(True, None)

    @staticmethod
    def every(interval: str) -> "Trigger":
        return Trigger(False, interval)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _sized(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``handler`` whose own shuffles have at least as many partitions as the micro-batch it gets."""

    def handle(df: DataFrame, batch_id: int) -> None:
        conf = df.sparkSession.conf
        previous = conf.get(SHUFFLE_PARTITIONS)
        conf.set(SHUFFLE_PARTITIONS, str(max(int(previous), df.rdd.getNumPartitions())))
        try:
            handler(df, batch_id)
        finally:
            # The next micro-batch is planned with it.
            conf.set(SHUFFLE_PARTITIONS, previous)

    return handle


def start(
    stream: DataFrame,
    checkpoint: str,
    trigger: Trigger,
    handler: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
    sink: Callable | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``handler`` (``foreachBatch``) or a configured ``sink``.

    Stateful operators keep one state store per shuffle partition, the
    number is fixed by the checkpoint at the first run, and adaptive
    execution does not resize streaming shuffles.  A new query therefore
    starts with ``state_partitions`` shuffle partitions (by default one per
    core of the cluster) instead of the session's batch-oriented setting; a
    restarted query keeps the number its checkpoint recorded.
    """
    spark = stream.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger.available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger.interval:
        writer = writer.trigger(processingTime=trigger.interval)
    if handler is not None:
        writer = writer.foreachBatch(_sized(handler))
    if sink is not None:
        writer = sink(writer)
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def run(query: StreamingQuery, trigger: Trigger) -> StreamingQuery:
    """Wait for a backlog run to finish; raise the query's error if it failed."""
    if trigger.available_now:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
    return query
