"""Parsing, filters and rejects on small hand-written messages."""

import datetime as dt
import json

from clickflow.operators import filters, parsing
from clickflow.schemas import RAW_TOPIC

# All messages below are made up for these tests, including the broken JSON.
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelope(**changes):
    content = {"event": "AppClick", "time": 10100, "properties": {"userId": "u1", "article_id": "a1"}}
    msg = {"project": "newsearn", "content": content}
    for key, value in changes.items():
        if key in ("userId", "article_id", "userid"):
            content["properties"][key] = value
        elif key in ("event", "time", "properties"):
            content[key] = value
        else:
            msg[key] = value
    return msg


def raw(spark, values):
    rows = [(v, 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_TOPIC)


def parsed_one(spark, value):
    rows = parsing.annotate_actions(raw(spark, [value])).collect()
    return rows[0]


def test_sample_message_parses(spark):
    r = parsed_one(spark, json.dumps(envelope()))
    assert (r.user_id, r.article_id, r.action, r.reject_reason) == ("u1", "a1", "AppClick", None)


def test_nested_levels_as_json_strings(spark):
    msg = envelope()
    msg["content"]["properties"] = json.dumps(msg["content"]["properties"])
    msg["content"] = json.dumps(msg["content"])
    r = parsed_one(spark, json.dumps(msg))
    assert (r.user_id, r.article_id, r.action, r.reject_reason) == ("u1", "a1", "AppClick", None)


def test_numeric_user_becomes_text(spark):
    assert parsed_one(spark, json.dumps(envelope(userId=7))).user_id == "7"


def test_empty_and_padded_user_kept_verbatim(spark):
    assert parsed_one(spark, json.dumps(envelope(userId=""))).user_id == ""
    assert parsed_one(spark, json.dumps(envelope(userId=" 1 "))).user_id == " 1 "


def test_key_case_matters(spark):
    msg = envelope()
    del msg["content"]["properties"]["userId"]
    msg["content"]["properties"]["userid"] = "u1"
    r = parsed_one(spark, json.dumps(msg))
    assert r.user_id is None and r.reject_reason is None


def test_reject_reasons_in_order(spark):
    no_content = envelope()
    del no_content["content"]
    no_props = envelope()
    del no_props["content"]["properties"]
    cases = {
        None: "malformed_json",
        "": "malformed_json",
        "{bad": "malformed_json",
        "[1, 2]": "malformed_json",
        "null": "malformed_json",
        json.dumps(no_content): "missing_content",
        json.dumps(envelope(content="")): "missing_content",
        json.dumps(envelope(content=None)): "missing_content",
        json.dumps(envelope(content="{bad")): "malformed_json",
        json.dumps(envelope(content=5)): "malformed_json",
        json.dumps(no_props): "missing_properties",
        json.dumps(envelope(properties=None)): "missing_properties",
        json.dumps(envelope(properties="")): "malformed_json",
        json.dumps(envelope(properties="{bad")): "malformed_json",
    }
    values = list(cases)
    got = parsing.annotate_actions(raw(spark, values)).orderBy("seq").select("reject_reason").collect()
    assert [r.reject_reason for r in got] == [cases[v] for v in values]


def test_parse_and_reject_partition_the_input(spark):
    values = [json.dumps(envelope()), "{bad", None, json.dumps(envelope()), json.dumps(envelope(content=""))]
    df = raw(spark, values)
    assert parsing.parse_actions(df).count() + parsing.reject_actions(df).count() == len(values)


def test_filters(spark):
    values = [
        json.dumps(envelope()),
        json.dumps(envelope(event="AppClickBanner")),
        json.dumps(envelope(event=" AppClick")),
        json.dumps(envelope(article_id=None)),
        json.dumps(envelope(userId="")),
        json.dumps(envelope(project="NewsEarn")),
        json.dumps(envelope(project="newsearn_test")),
    ]
    df = raw(spark, values)
    actions = parsing.parse_actions(df)
    valid = sorted(r.seq for r in filters.valid_clicks(actions).collect())
    assert valid == [0, 4, 5, 6]
    known = sorted(r.seq for r in filters.known_users(actions).collect())
    assert known == [0, 1, 2, 3, 4, 5, 6]
    contains = sorted(r.seq for r in filters.raw_contains(df).collect())
    # 'newsearn_test' contains 'newsearn'; 'NewsEarn' does not; the banner event contains 'AppClick'.
    assert contains == [0, 1, 2, 3, 4, 6]


def test_experiments(spark):
    values = [
        json.dumps({"userid": "u1", "domain_name": "内容推荐", "experiment_name": "exp_0"}),
        json.dumps({"userId": "u2", "domain_name": "内容推荐", "experiment_name": "exp_1"}),
        json.dumps({"userid": 3, "domain_name": "内容推荐 ", "experiment_name": "exp_2"}),
        json.dumps({"userid": "u4", "domain_name": "内容 推荐"}),
        "{bad",
        None,
    ]
    df = raw(spark, values)
    exps = parsing.parse_experiments(df).orderBy("seq").collect()
    assert [(r.user_id, r.experiment_name) for r in exps] == [("u1", "exp_0"), (None, "exp_1"), ("3", "exp_2"), ("u4", None)]
    assert parsing.reject_experiments(df).count() == 2
    domain = filters.experiment_domain(parsing.parse_experiments(df)).collect()
    assert sorted(r.seq for r in domain) == [0, 1]


def test_where_expression(spark):
    df = spark.createDataFrame([("Cris", "男", 22), ("cris", "男", 22), (" Cris", "男", 22)], "name string, sex string, age int")
    assert filters.where_expression(df, "name = 'Cris'").count() == 1
