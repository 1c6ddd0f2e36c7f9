"""Inherited event time, arrival-batch watermarks and late rows."""

import datetime as dt
import json

from clickflow.operators.event_time import inherited_event_time
from clickflow.operators.windows import event_time_counts, late_rows, loss_by_delay
from clickflow.schemas import RAW_TOPIC


# Messages here are made up for the tests; "soon" and "{bad" are deliberately broken.
def msg(project="newsearn", time=None, user="a", event="AppClick", with_time=True):
    content = {"event": event, "properties": {"userId": user, "article_id": "x"}}
    if with_time:
        content["time"] = time
    return json.dumps({"project": project, "content": content})


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def test_inherited_time_takes_the_last_not_the_maximum(spark):
    rows = [
        (msg(with_time=False), 0, 0, ts(0)),
        (msg(time=5000), 0, 1, ts(0)),
        (msg(project="other", time=9000), 0, 2, ts(0)),
        (msg(time=4000), 0, 3, ts(0)),
        (msg(with_time=False), 0, 4, ts(0)),
        (msg(time="soon"), 0, 5, ts(0)),
        (msg(with_time=False), 0, 6, ts(0)),
        ("{bad", 0, 7, ts(0)),
        (msg(time="123"), 1, 0, ts(0)),
        (msg(time=None), 1, 1, ts(0)),
    ]
    df = spark.createDataFrame(rows, RAW_TOPIC)
    got = {(r.src_part, r.seq): r.event_ms for r in inherited_event_time(df).collect()}
    assert got == {
        (0, 0): 0,
        (0, 1): 5000,
        (0, 2): 5000,
        (0, 3): 4000,
        (0, 4): 4000,
        (0, 5): None,
        (0, 6): 4000,
        (0, 7): 4000,
        (1, 0): 123,
        (1, 1): 123,
    }


def test_inheritance_crosses_blocks(spark):
    rows = [(msg(time=1000 + i) if i % 7 == 0 else msg(with_time=False), 0, i, ts(0)) for i in range(40)]
    df = spark.createDataFrame(rows, RAW_TOPIC)
    small = {r.seq: r.event_ms for r in inherited_event_time(df, block_rows=4).collect()}
    whole = {r.seq: r.event_ms for r in inherited_event_time(df).collect()}
    assert small == whole
    assert small[13] == 1007 and small[14] == 1014


def staged(spark, batches):
    """Rows arriving in 200 ms batches: batch k arrives at k * 200 ms."""
    rows = []
    seq = 0
    for k, events in enumerate(batches):
        for user, event_ms, *rest in events:
            event = rest[0] if rest else "AppClick"
            rows.append((msg(time=event_ms, user=user, event=event), 0, seq, ts(k * 200)))
            seq += 1
    return spark.createDataFrame(rows, RAW_TOPIC)


def test_windows_and_late_rows(spark):
    df = staged(
        spark,
        [
            [("a", 10100), ("b", 10200), ("a", 10999), ("a", 11000)],
            [("a", 11500)],
            [("a", 10300)],
            [("b", 11999)],
            [("b", 12000)],
            [("a", 10400)],
            [("z", 60000)],
        ],
    )
    counts = {(r.window_start.replace(tzinfo=None), r.user_id): r.cnt for r in event_time_counts(df).collect()}

    def w(ms):
        return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)

    assert counts == {
        (w(10000), "a"): 3,
        (w(10000), "b"): 1,
        (w(11000), "a"): 2,
        (w(11000), "b"): 1,
        (w(12000), "b"): 1,
        (w(60000), "z"): 1,
    }
    late = late_rows(df).collect()
    assert [(r.user_id, r.event_ms) for r in late] == [("a", 10400)]


def test_filtered_rows_still_advance_time(spark):
    df = staged(spark, [[("a", 10100)], [("a", 60000, "AppView")], [("a", 10500)]])
    counts = event_time_counts(df).collect()
    assert [(r.user_id, r.cnt) for r in counts] == [("a", 1)]
    assert [r.event_ms for r in late_rows(df).collect()] == [10500]


def test_loss_by_delay(spark):
    df = staged(spark, [[("a", 10100)], [("a", 60000)], [("a", 10500)], [("a", 59000)]])
    got = {r.delay_ms: (r.counted, r.dropped) for r in loss_by_delay(df, [0, 1000, 100000]).collect()}
    assert got == {0: (4, 2), 1000: (4, 1), 100000: (4, 0)}
