"""Plan shape: no Python in the hot path, no cartesian products, pushdown to the scan."""

import json
import os

from clickflow.plans import records, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_runs_without_python(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(records.parse_actions(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(reports.offset_coverage(spark, base))
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_json_is_parsed_once_per_level(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(records.valid_clicks(spark, base))
    assert plan.count("from_json") == 3


def test_daily_report_reads_only_its_dates(spark, data_root):
    from clickflow.plans import jobs

    base = os.path.join(data_root, "sf0.001")
    df = jobs.daily_attribution_report(spark, base, first_dt="2026-03-05", last_dt="2026-03-06")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(dt" in plan
    dates = {r.dt.isoformat() for r in df.collect()}
    assert dates <= {"2026-03-05", "2026-03-06"}


def test_bad_time_rows_reach_the_reject_table(spark, data_root):
    import tempfile

    base = os.path.join(data_root, "sf0.01")
    path = tempfile.mkdtemp(prefix="rejects-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", "")) + "/t"
    stamped = records.inherited_event_time(spark, base, rejects_path=path)
    rejects = spark.read.parquet(path)
    assert rejects.count() == stamped.where("event_ms IS NULL").count() > 0
    assert {r.reject_reason for r in rejects.select("reject_reason").distinct().collect()} == {"bad_time"}


def test_event_time_counts_shuffle_no_message_text(spark, monkeypatch):
    from clickflow.operators import event_time
    from clickflow.operators import windows as counts
    from clickflow.schemas import RAW_TOPIC

    plans = []
    monkeypatch.setattr(event_time, "checkpointed", lambda df: plans.append(df) or df)
    counts.event_time_counts(spark.createDataFrame([], RAW_TOPIC))
    text = spark._jvm.PythonSQLUtils.explainString(plans[0]._jdf.queryExecution(), "formatted")
    shuffled = [part.split("\n\n")[0] for part in text.split(") Exchange\n")[1:]]
    assert shuffled and not any("value#" in part for part in shuffled)


def test_clicks_spelled_with_escapes_are_parsed(spark):
    from clickflow.schemas import RAW_TOPIC
    from clickflow.streaming.jobs import click_stream

    # Made-up messages: the action's name is written as it is, in escapes, and in escapes within a JSON text.
    plain = '{"event": "AppClick", "properties": {"userId": "u", "article_id": "a"}}'
    escaped = plain.replace("AppClick", "\\u0041ppClick")
    contents = [plain, escaped, json.dumps(escaped), plain.replace("AppClick", "AppView")]
    rows = [(f'{{"project": "newsearn", "content": {content}}}', 0, i, None) for i, content in enumerate(contents)]
    assert {r.seq for r in click_stream(spark.createDataFrame(rows, RAW_TOPIC)).collect()} == {0, 1, 2}
