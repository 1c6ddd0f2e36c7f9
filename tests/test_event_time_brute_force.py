"""Event-time counts equal a plain-Python evaluation of the same rules."""

import datetime as dt
import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators.windows import event_time_counts
from clickflow.schemas import RAW_TOPIC

# Made-up messages: projects, events, users and times drawn at random,
# including unusable times ("soon", "-1e3") and repeated deliveries.
MESSAGE = st.fixed_dictionaries(
    {
        "project": st.sampled_from(["newsearn", "newsearn", "other"]),
        "event": st.sampled_from(["AppClick", "AppClick", "AppView"]),
        "user": st.sampled_from(["u1", "u2", None]),
        "time": st.one_of(st.integers(0, 4000), st.sampled_from(["123", "soon", "-1e3"]), st.none()),
        "arrival": st.integers(0, 3000),
        "part": st.integers(0, 1),
        "copies": st.sampled_from([1, 1, 1, 2]),
    }
)
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def build(messages):
    rows = []
    seqs = {0: 0, 1: 0}
    for m in sorted(messages, key=lambda m: (m["arrival"], m["part"])):
        content = {"event": m["event"], "properties": {"article_id": "a"}}
        if m["user"] is not None:
            content["properties"]["userId"] = m["user"]
        if m["time"] is not None:
            content["time"] = m["time"]
        value = json.dumps({"project": m["project"], "content": content})
        for _ in range(m["copies"]):
            rows.append((value, m["part"], seqs[m["part"]], m["arrival"]))
        seqs[m["part"]] += 1
    return rows


def brute_force(rows, window_ms=1000, delay_ms=1000, batch_ms=200):
    event = {}
    last = {}
    for value, part, seq, arrival in sorted(rows, key=lambda r: (r[1], r[2])):
        msg = json.loads(value)
        t = msg["content"].get("time")
        own, bad = None, False
        if msg["project"] == "newsearn" and t is not None:
            text = str(t)
            if INTEGER.match(text):
                own = int(text)
            else:
                bad = True
        if own is not None:
            last[part] = own
        event[(part, seq)] = None if bad else (own if own is not None else last.get(part, 0))
    batch_max = {}
    for value, part, seq, arrival in rows:
        e = event[(part, seq)]
        b = arrival // batch_ms
        if e is not None:
            batch_max[b] = max(batch_max.get(b, e), e)
    counts = Counter()
    for value, part, seq, arrival in rows:
        e = event[(part, seq)]
        msg = json.loads(value)
        user = msg["content"]["properties"].get("userId")
        if e is None or user is None or "newsearn" not in value or "AppClick" not in value:
            continue
        b = arrival // batch_ms
        earlier = [m for k, m in batch_max.items() if k < b]
        start = (e // window_ms) * window_ms
        if earlier and start + window_ms <= max(earlier) - delay_ms:
            continue
        counts[(start, user)] += 1
    return counts


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages=st.lists(MESSAGE, min_size=1, max_size=40))
def test_counts_match_brute_force(spark, messages):
    rows = build(messages)
    df = spark.createDataFrame(
        [(v, p, s, dt.datetime.fromtimestamp(a / 1000, tz=dt.timezone.utc)) for v, p, s, a in rows], RAW_TOPIC
    )
    got = Counter()
    for r in event_time_counts(df).collect():
        start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        got[(start, r.user_id)] += r.cnt
    assert got == brute_force(rows)
