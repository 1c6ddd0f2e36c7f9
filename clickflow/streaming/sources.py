"""Streams of raw topic rows: from a broker when one is given, else from files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickflow.sinks.files import count_files
from clickflow.sources.topics import backlog_partitions, stream_topic_files, stream_topic_kafka, table_path


@dataclass(frozen=True)
class TopicStream:
    """Where a job reads one topic from.

    With ``brokers`` the topic is consumed from the broker under its own
    consumer identity (``group_id`` as prefix); otherwise ``base_dir`` holds the
    topic backlog as Parquet and is read as a file stream.  ``starting_offsets``
    holds for the first start on a job folder, or else ``starting_ms``: the first message
    from that moment on, in every partition.  The limits bound a micro-batch.
    """

    topic: str
    base_dir: str | None = None
    brokers: str | None = None
    group_id: str | None = None
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    starting_ms: int | None = None

    def open(self, spark: SparkSession) -> DataFrame:
        if self.brokers:
            return stream_topic_kafka(
                spark, self.brokers, self.topic, self.group_id, self.starting_offsets, self.max_offsets_per_trigger, self.starting_ms
            )
        if not self.base_dir:
            raise ValueError("a topic stream needs brokers or a base folder")
        stream = stream_topic_files(spark, self.base_dir, self.topic, self.max_files_per_trigger)
        # A backlog of few files would be parsed by few tasks, each with a share that grows
        # with it; spread its rows first.  Backlogs of many files are left as they are.
        parts = backlog_partitions(spark, self.base_dir, self.topic)
        if count_files(spark, table_path(self.base_dir, self.topic), parts) < parts:
            stream = stream.repartition(parts)
        return stream
