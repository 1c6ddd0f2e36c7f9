"""The count job gives the batch answer however the input is cut into micro-batches."""

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators.windows import event_time_counts
from clickflow.schemas import RAW_TOPIC
from clickflow.streaming.jobs import ClickCountJob, JobDirs
from clickflow.streaming.runner import Trigger, run, start
from clickflow.streaming.sources import TopicStream

# Made-up messages: three users, clicks and views, some unusable times.
EVENT = st.tuples(
    st.sampled_from(["u1", "u2", "u3"]),
    st.sampled_from(["AppClick", "AppClick", "AppView"]),
    st.one_of(st.integers(min_value=0, max_value=5000), st.just("soon"), st.none()),
    st.integers(min_value=0, max_value=4000),
    st.integers(min_value=0, max_value=1),
)


def messages(events):
    rows = []
    seqs = {0: 0, 1: 0}
    for user, event, time_ms, arrival_ms, part in sorted(events, key=lambda e: (e[3], e[4])):
        content = {"event": event, "properties": {"userId": user, "article_id": "x"}}
        if time_ms is not None:
            content["time"] = time_ms
        value = json.dumps({"project": "newsearn", "content": content})
        arrival = dt.datetime.fromtimestamp(arrival_ms / 1000, tz=dt.timezone.utc)
        rows.append((value, part, seqs[part], arrival))
        seqs[part] += 1
    return rows


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(EVENT, min_size=5, max_size=40), cuts=st.lists(st.floats(0, 1), min_size=1, max_size=2))
def test_any_split_gives_the_batch_answer(spark, events, cuts):
    rows = messages(events)
    whole = spark.createDataFrame(rows, RAW_TOPIC)
    counts = event_time_counts(whole, window_ms=1000, delay_ms=200, batch_ms=200)
    want = {
        r.user_id: r.cnt
        for r in counts.groupBy("user_id").agg(F.max_by("cnt", "window_start").alias("cnt")).collect()
    }

    root = tempfile.mkdtemp(prefix="split-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
    dirs = JobDirs(root)
    job = ClickCountJob(spark, dirs, None, window_ms=1000, delay_ms=200, batch_ms=200, console=False)
    bounds = sorted({0, len(rows), *[int(c * len(rows)) for c in cuts]})
    staged = f"{root}/staged"
    os.makedirs(f"{staged}/action_log.parquet", exist_ok=True)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if lo == hi:
            continue
        spark.createDataFrame(rows[lo:hi], RAW_TOPIC).coalesce(1).write.parquet(f"{staged}/action_log.parquet/part-{i}")
        stream = TopicStream("action_log", base_dir=staged).open(spark)
        run(start(stream, dirs.checkpoint, Trigger.backlog(), handler=job.handle), Trigger.backlog())
    got = {r.userid: r.cnt for r in job.result().collect()}
    assert got == want
