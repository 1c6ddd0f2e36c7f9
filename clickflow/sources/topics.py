"""Message topics as raw frames ``value, src_part, seq, arrival_ts``.

A topic is read either from a broker (``format("kafka")``) or, offline, from
a folder of Parquet files holding its backlog.  Both yield the same declared
four-column schema; nothing is inferred, parsed or deduplicated here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import RAW_TOPIC
from clickflow.sinks.files import is_dir, total_bytes

ACTION_TOPIC = "action_log"
EXPERIMENT_TOPIC = "abtest_log"
#: Parquet bytes of a backlog that one partition gets; as text they are several times as many.
PARTITION_BYTES = 16 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, base_dir: str, topic: str, min_partitions: int | None = None) -> DataFrame:
    """The whole backlog of one topic as a batch DataFrame with the raw schema.

    Parsing JSON is the costly step, and a scan yields one partition per file
    split.  When the backlog is so small that the scan yields fewer partitions
    than the cluster can run at once (``min_partitions``, by default the
    default parallelism), the rows are spread round-robin first; over a large
    backlog the scan is already wide and nothing is added.
    """
    df = spark.read.schema(RAW_TOPIC).parquet(table_path(base_dir, topic))
    return widen(spark, df, min_partitions)


def widen(spark: SparkSession, df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` partitions when it has fewer."""
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def backlog_partitions(spark: SparkSession, base_dir: str, *topics: str) -> int:
    """Partitions for the backlog of ``topics``: one for each core, and more as it grows."""
    size = sum(total_bytes(spark, table_path(base_dir, topic)) for topic in topics)
    return max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))


def stream_topic_files(
    spark: SparkSession, base_dir: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One topic's backlog read as a stream, from the earliest file.

    ``base_dir`` holds the topic as ``<topic>.parquet`` (one file or a folder of
    segment files).  Offsets are the file log kept in the query's checkpoint.
    """
    reader = spark.readStream.schema(RAW_TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, topic)
    if is_dir(spark, path):
        # A folder of segment files, possibly nested one level per segment.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A single file: a glob lets the file source watch it.
    return reader.option("basePath", base_dir).parquet(path + "*")


def stream_topic_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    starting_ms: int | None = None,
) -> DataFrame:
    """One broker topic read as a stream, projected to the raw frame.

    Every query gets its own consumer identity (``groupIdPrefix``); offsets live
    in the query's checkpoint, not in the broker's group.  The broker's append
    time is the arrival time, which holds on ``LogAppendTime`` topics.
    ``max_offsets_per_trigger`` bounds a micro-batch, so a long backlog is
    drained in batches whose state and shuffles fit the cluster.  ``starting_ms``
    starts at the first message from a moment on; a partition without one, at its end.
    """
    options = {"groupIdPrefix": group_id or f"clickflow-{uuid.uuid4().hex[:8]}"}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = max_offsets_per_trigger
    if starting_ms is None:
        options["startingOffsets"] = starting_offsets
    else:
        options |= {"startingTimestamp": starting_ms, "startingOffsetsByTimestampStrategy": "latest"}
    return _from_kafka(spark, spark.readStream, brokers, topic, options)


def read_topic_kafka(spark: SparkSession, brokers: str, topic: str, ending_ms: int) -> DataFrame:
    """One broker topic from its earliest message up to, without, the first from a moment on."""
    return _from_kafka(spark, spark.read, brokers, topic, {"startingOffsets": "earliest", "endingTimestamp": ending_ms})


def _from_kafka(spark: SparkSession, reader, brokers: str, topic: str, options: dict) -> DataFrame:
    raw = (
        reader.format("kafka")
        .options(**options)
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        # Split large partitions' offset ranges so parsing uses every core.
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .load()
    )
    return raw.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("src_part"),
        F.col("offset").cast("long").alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
    )


def segment_ids(topic_dfs: list[DataFrame], segment_ms: int) -> list[int]:
    """The arrival-time segments holding rows of any of the topics, in order.

    One row per segment comes back to the driver: the count is the time span
    divided by ``segment_ms``, whatever the data volume.
    """
    ids: set[int] = set()
    for df in topic_dfs:
        seg = F.floor(F.unix_millis("arrival_ts") / F.lit(segment_ms)).cast("long").alias("_segment")
        ids.update(r["_segment"] for r in df.select(seg).distinct().collect())
    return sorted(ids)


def stage_segment(topic_df: DataFrame, out_dir: str, topic: str, segment_ms: int, segment: int) -> str:
    """Append one arrival-time segment of a topic backlog as a new folder of files.

    Segment ``k`` holds the rows whose arrival time falls in
    ``[k*segment_ms, (k+1)*segment_ms)``.  Appending segments one by one and
    letting a file stream pick each up replays the topic in arrival order, the
    way a broker delivers it.
    """
    seg = F.floor(F.unix_millis("arrival_ts") / F.lit(segment_ms)).cast("long")
    target = f"{table_path(out_dir, topic)}/seg-{segment:012d}"
    topic_df.where(seg == F.lit(segment)).write.mode("overwrite").parquet(target)
    return target
