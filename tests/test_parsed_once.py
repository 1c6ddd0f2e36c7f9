"""Messages are parsed once on their way to an event time."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from clickflow.operators.event_time import stamp_event_time
from clickflow.schemas import RAW_TOPIC
from clickflow.streaming import jobs, unique
from clickflow.streaming.jobs import ClickCountJob, JobDirs, LastActionJob
from clickflow.streaming.unique import DeliveredClicks


def message(n):
    """A made-up click; every seventh has no readable time."""
    content = {"event": "AppClick", "time": "soon" if n % 7 == 0 else 1000 * n, "properties": {"userId": f"u{n % 5}", "article_id": "x"}}
    return json.dumps({"project": "newsearn", "content": content}), n % 2, n, dt.datetime(2024, 1, 1, 0, 0, n, tzinfo=dt.timezone.utc)


@pytest.fixture
def topic(spark):
    """The topic and how often a text of it was read."""
    reads = spark.sparkContext.accumulator(0)

    def text(value):
        reads.add(1)
        return value

    raw = spark.createDataFrame([message(n) for n in range(60)], RAW_TOPIC)
    return raw.repartition(4).withColumn("value", F.udf(text, "string")("value")), reads


def test_stamping_reads_each_text_once(topic):
    raw, reads = topic
    assert stamp_event_time(raw, "user_id").count() == reads.value


@pytest.mark.parametrize("job", [lambda spark, dirs: ClickCountJob(spark, dirs, None, console=False), DeliveredClicks], ids=["counts", "unique"])
def test_a_micro_batch_reads_each_text_once(spark, topic, job):
    raw, reads = topic
    job(spark, JobDirs(tempfile.mkdtemp(prefix="once-"))).handle(raw, 0)
    assert raw.count() == reads.value


STAMPING = [(jobs, lambda spark, dirs: ClickCountJob(spark, dirs, None, console=False)), (unique, DeliveredClicks)]


@pytest.mark.parametrize("module,job", STAMPING, ids=["counts", "unique"])
def test_messages_are_parsed_before_the_fill_scans_them_twice(spark, topic, monkeypatch, module, job):
    """Executors that run both scans at once on rows not kept yet would parse them twice."""
    raw, reads = topic
    fill, parsed = module.fill_event_time, []
    monkeypatch.setattr(module, "fill_event_time", lambda *args, **named: parsed.append(reads.value) or fill(*args, **named))
    job(spark, JobDirs(tempfile.mkdtemp(prefix="once-"))).handle(raw, 0)
    assert parsed == [raw.count()]


def odd_topic(spark):
    """Made-up messages: without text, unreadable, without a user, with a bad time, and a click that is delivered twice."""
    click = '{"project": "newsearn", "content": {"event": "AppClick", "time": %s, "properties": {%s"article_id": "x"}}}'
    texts = [None, "{AppClick", '{"project": "newsearn"}', click % ('"soon"', '"userId": "u", '), click % (5000, ""), click % (6000, '"userId": "", '), *[click % (7000, '"userId": "u", ')] * 2]
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(text, 0, min(n, 6), at) for n, text in enumerate(texts)], RAW_TOPIC), texts


def reject_rows(job):
    return sorted((row.seq, row.value, row.reject_reason) for row in job.rejects.read().collect())


def untimely(texts):
    """Rejects of a job that gives messages an event time."""
    return [(0, None, "malformed_json"), (1, texts[1], "malformed_json"), (2, texts[2], "missing_content"), (3, texts[3], "bad_time")]


def test_counts_and_rejects_of_odd_messages(spark):
    raw, texts = odd_topic(spark)
    job = ClickCountJob(spark, JobDirs(tempfile.mkdtemp(prefix="odd-")), None, console=False)
    job.handle(raw, 0)
    assert reject_rows(job) == untimely(texts)
    assert {(row.userid, row.cnt) for row in job.result().collect()} == {("", 1), ("u", 2)}


def test_deliveries_and_rejects_of_odd_messages(spark):
    raw, texts = odd_topic(spark)
    job = DeliveredClicks(spark, JobDirs(tempfile.mkdtemp(prefix="odd-")))
    job.handle(raw, 0)
    assert reject_rows(job) == untimely(texts)
    delivered = sorted((row.seq, row.user_id, row.event_ms) for row in job.clicks.read().drop("digest").collect() if row.event_ms is not None)
    assert delivered == [(5, "", 6000), (6, "u", 7000), (6, "u", 7000)]
    assert [row.seq for row in job.clicks.read().where("event_ms is null").collect()] == [3]


def test_one_scan_finds_all_rejects_of_last_actions(spark, topic, monkeypatch):
    """It is the first on the parsed rows; two at once, on different executors, would both parse the messages."""
    raw, _ = topic
    job, scans = LastActionJob(spark, JobDirs(tempfile.mkdtemp(prefix="once-")), None, console=False), []
    monkeypatch.setattr(job.rejects, "write", lambda _, rows: scans.append(rows._jdf.queryExecution().withCachedData().toString().count("InMemoryRelation")))
    job.handle(raw, 0)
    assert scans == [1]


def test_cells_and_rejects_of_odd_messages(spark):
    raw, texts = odd_topic(spark)
    job = LastActionJob(spark, JobDirs(tempfile.mkdtemp(prefix="odd-")), None, console=False)
    job.handle(raw, 0)
    # Messages that don't hold the word AppClick are not looked at.
    assert reject_rows(job) == [(1, texts[1], "malformed_json"), (4, texts[4], "null_key"), (5, texts[5], "null_key")]
    assert [tuple(row) for row in job.result().collect()] == [("u", "app", "action", "UserAction{userId='u', articleId='x', action='AppClick'}")]


def test_counting_scans_the_stamped_rows_once(spark, topic, monkeypatch):
    """The largest event time of each arrival batch is worked out before, and not again for both of its uses."""
    job, scanned = ClickCountJob(spark, JobDirs(tempfile.mkdtemp(prefix="once-")), None, console=False), []
    count = job._counts

    def counted(*args):
        counts = count(*args)
        leaves = counts._jdf.queryExecution().withCachedData().collectLeaves()
        scanned.append(sum("event_ms" in leaves.apply(n).output().toString() for n in range(leaves.size())))
        return counts

    monkeypatch.setattr(job, "_counts", counted)
    job.handle(topic[0], 0)
    assert scanned == [1]
