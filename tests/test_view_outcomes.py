"""Views are settled once, however the topic's partitions are read and wherever the job stops.

The messages are made up for these tests.
"""

import json
import os
import tempfile

import pytest

from clickflow.operators.audit import field_profile
from clickflow.plans import jobs
from clickflow.schemas import RAW_TOPIC

MINUTE = 60_000


def _topic(spark, messages):
    """``messages`` are action, partition and minute, all of one user and article."""
    rows = []
    for seq, (action, part, minute) in enumerate(messages):
        text = json.dumps({"project": "newsearn", "content": {"event": action, "properties": {"userId": "1", "article_id": "7"}}})
        rows.append((text, part, seq, minute * MINUTE))
    raw = spark.createDataFrame(rows, "value string, src_part int, seq long, at long")
    return raw.selectExpr("value", "src_part", "seq", "timestamp_millis(at) arrival_ts").to(RAW_TOPIC)


def _minutes(outcomes):
    rows = outcomes.selectExpr("unix_millis(viewed_at) div 60000", "unix_millis(clicked_at) div 60000").collect()
    return sorted(((a, b) for a, b in rows), key=str)


def test_a_stop_in_the_middle_loses_no_view_and_writes_none_twice(spark, data_root):
    base, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="stopped-")
    with pytest.raises(Exception, match="planned stop"):
        jobs.job_view_outcomes(spark, base, job_dir=folder, stop_batch=0)
    again = jobs.job_view_outcomes(spark, base, job_dir=folder, stop_batch=0)
    assert sorted(again.collect(), key=str) == sorted(jobs.job_view_outcomes(spark, base).collect(), key=str)


def test_field_kinds_of_odd_messages(spark):
    texts = ['{"a": 1, "a": "x", "b": {"c": 1, "c": null}}', '{"a": 1.5, "b": "{\\"c\\": [1]}", "A ": true}', '{"b": "text"}', "[1]", "{} x", None]
    raw = spark.createDataFrame([(t,) for t in texts], "value string").selectExpr("value", "timestamp_millis(0) arrival_ts")
    got = {(r.level, r.field, r.kind): r.messages for r in field_profile(raw, "topic", ["b"]).collect()}
    assert got == {
        ("message", "a", "string"): 1,
        ("message", "a", "number"): 1,
        ("message", "A ", "boolean"): 1,
        ("message", "b", "object"): 1,
        ("message", "b", "string"): 2,
        ("b", "c", "null"): 1,
        ("b", "c", "array"): 1,
    }
