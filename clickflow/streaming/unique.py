"""Each click message stored once, however often and late the topic repeats it.

Two streams, so that both can keep their state without limit:

1. ``DeliveredClicks`` gives every delivered click its event time and a digest of its
   message, and writes them to a folder.
2. ``first_seen`` reads that folder and keeps every message's digest in the state store,
   without expiry.  Only messages that weren't there before come out.

What the first stream writes twice after a failure is one more repetition to the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.clock import local_date
from clickflow.operators import filters, parsing
from clickflow.operators.event_time import bad_time_rejects, fill_event_time, partition_progress, text_of_rejects, with_own_time
from clickflow.operators.timeline import message_digest
from clickflow.schemas import RAW_COLUMNS
from clickflow.sinks.batches import BatchTable
from clickflow.sources.topics import widen
from clickflow.streaming.jobs import PROGRESS, REJECTS, JobDirs

DELIVERIES = T.StructType(
    [
        T.StructField("src_part", T.IntegerType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("event_ms", T.LongType()),
    ]
)
UNIQUE = T.StructType([f for f in DELIVERIES.fields if f.name != "digest"] + [T.StructField("dt", T.DateType())])


class DeliveredClicks:
    """Clicks as they were delivered, with event time; unreadable messages go to ``rejects``."""

    def __init__(self, spark: SparkSession, dirs: JobDirs):
        self.spark = spark
        self.clicks = BatchTable(spark, dirs.store("deliveries"), DELIVERIES)
        self.rejects = BatchTable(spark, dirs.store("rejects"), REJECTS)
        self.progress = BatchTable(spark, dirs.store("progress"), PROGRESS)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        before = self.progress.left_by(batch_id - 1).persist()
        parsed = with_own_time(parsing.annotate_actions(widen(self.spark, df))).withColumn("digest", F.when(filters.is_valid_click(), message_digest()))
        timed = text_of_rejects(parsed).drop("project", "content_ok", "time_text").persist()
        # This pass parses the messages and keeps them.  It has to be a single scan: where two read
        # rows at once that aren't kept yet, on different executors, both parse them.
        self.progress.write(batch_id, partition_progress(timed, 1, before).withColumn("reached_ms", F.lit(None).cast("long")))
        rejects = timed.where(F.col("reject_reason").isNotNull())
        bad_times = bad_time_rejects(timed.where(F.col("reject_reason").isNull()))
        self.rejects.write(batch_id, rejects.select(*RAW_COLUMNS, "reject_reason").unionByName(bad_times))
        clicks = filters.valid_clicks(parsing.accepted_actions(fill_event_time(timed, initial=before)))
        self.clicks.write(batch_id, clicks)
        for d in (timed, before):
            d.unpersist()

    def stream(self) -> DataFrame:
        """The written clicks as a stream; files that a repeated batch replaced may be gone."""
        return self.spark.readStream.schema(self.clicks.stored).option("ignoreMissingFiles", "true").parquet(self.clicks.root)


def first_seen(deliveries: DataFrame) -> DataFrame:
    """``UNIQUE`` rows of messages that no earlier micro-batch had, for update mode.

    Of several deliveries in one micro-batch the one with the lowest offset is taken.
    """
    rest = [f.name for f in DELIVERIES.fields if f.name not in ("src_part", "digest", "seq")]
    # A message is new if the micro-batch that it came with first is also its last.
    stamped = deliveries.withColumn("now", F.current_timestamp())
    seen = stamped.groupBy("src_part", "digest").agg(F.min(F.struct("seq", *rest)).alias("first"), F.min("now").alias("since"), F.max("now").alias("until"))
    new = seen.where(F.col("since") == F.col("until")).select("src_part", "first.*")
    return new.withColumn("dt", local_date(F.col("arrival_ts"))).select(*UNIQUE.names)
