"""Joins, changelogs, conversions and store merges on small hand-built rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clickflow.functions.clock import local_date


# Users, articles and experiments here are made up for the tests.
def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def clicks(spark, rows):
    return spark.createDataFrame(
        [(u, a, "AppClick", 0, i, ts(ms)) for i, (u, a, ms) in enumerate(rows)],
        "user_id string, article_id string, action string, src_part int, seq long, arrival_ts timestamp",
    )


def assignments(spark, rows):
    return spark.createDataFrame(
        [(u, "内容推荐", e, 0, i, ts(ms)) for i, (u, e, ms) in enumerate(rows)],
        "user_id string, domain_name string, experiment_name string, src_part int, seq long, arrival_ts timestamp",
    )


def test_china_date_boundary(spark):
    df = spark.createDataFrame([(1704124799999,), (1704124800000,)], "ms long")
    got = [r[0].isoformat() for r in df.select(local_date(F.timestamp_millis("ms"))).collect()]
    assert got == ["2024-01-01", "2024-01-02"]
