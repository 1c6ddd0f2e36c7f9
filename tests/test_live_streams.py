"""Streams fed file by file: Spark's watermark, and stateful changelogs."""

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from clickflow.operators.filters import valid_clicks
from clickflow.operators.parsing import parse_actions
from clickflow.plans import expected_sql as sql
from clickflow.plans import jobs
from clickflow.schemas import RAW_TOPIC
from clickflow.sources import topics
from clickflow.streaming.runner import SHUFFLE_PARTITIONS, Trigger, run, start
from clickflow.streaming.sources import TopicStream


# Messages fed to the streams are made up for the tests.
def msg(user, event_ms, event="AppClick"):
    content = {"event": event, "time": event_ms, "properties": {"userId": user, "article_id": "x"}}
    return json.dumps({"project": "newsearn", "content": content})


class FileFeed:
    """A folder the test appends files to, read as a stream."""

    def __init__(self, spark):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="feed-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
        os.makedirs(f"{self.dir}/in", exist_ok=True)
        self.n = 0
        self.seq = 0

    def add(self, rows):
        data = []
        for user, event_ms, *rest in rows:
            data.append((msg(user, event_ms, *rest), 0, self.seq, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
            self.seq += 1
        self.spark.createDataFrame(data, RAW_TOPIC).coalesce(1).write.parquet(f"{self.dir}/in/f{self.n:04d}")
        self.n += 1
        time.sleep(0.05)

    def stream(self):
        return self.spark.readStream.schema(RAW_TOPIC).option("recursiveFileLookup", "true").parquet(f"{self.dir}/in")


def test_partitions_grow_with_the_backlog(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.01")
    size = os.path.getsize(os.path.join(base, "action_log.parquet"))
    monkeypatch.setattr(topics, "PARTITION_BYTES", size // 20)
    seen = []

    def handler(df, batch_id):
        shuffled = df.groupBy("seq").count()
        seen.append((df.rdd.getNumPartitions(), int(shuffled.sparkSession.conf.get(SHUFFLE_PARTITIONS))))

    stream = TopicStream(topics.ACTION_TOPIC, base_dir=base).open(spark)
    run(start(stream, tempfile.mkdtemp(prefix="sized-"), Trigger.backlog(), handler=handler), Trigger.backlog())
    assert seen and all(20 <= parts <= 21 and shuffles == parts for parts, shuffles in seen)


def test_the_state_of_unique_clicks_is_spread_by_the_backlog(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(topics, "PARTITION_BYTES", os.path.getsize(os.path.join(base, "action_log.parquet")) // 12)
    job_dir = tempfile.mkdtemp(prefix="unique-")
    jobs.job_unique_clicks(spark, base, job_dir=job_dir)
    stores = [name for name in os.listdir(f"{job_dir}/first_seen/checkpoint/state/0") if name.isdigit()]
    assert 12 <= len(stores) <= 13
