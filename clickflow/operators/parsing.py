"""Flatten topic messages into records and set aside the ones that cannot be read.

User-action messages look like ``{"project", "content": {"event", "time",
"properties": {"userId", "article_id"}}}`` where ``content`` and
``properties`` may each be an object or that object encoded as a JSON string.
Experiment messages are flat: ``{"userid", "domain_name", "experiment_name"}``.

``annotate_actions`` parses each level once and derives both the record and
its reject reason, so the accepted and rejected outputs partition the input
exactly: every raw row lands in one of them, once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.json_text import field, is_object, object_fields, parse_once
from clickflow.schemas import ACTION_COLUMNS, EXPERIMENT_COLUMNS, RAW_COLUMNS

MALFORMED_JSON = "malformed_json"
MISSING_CONTENT = "missing_content"
MISSING_PROPERTIES = "missing_properties"
BAD_TIME = "bad_time"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"

# Helper columns added by annotate_actions and dropped by the public operators.
_ENVELOPE, _CONTENT, _PROPS = "_env", "_content", "_props"


def annotate_actions(raw: DataFrame) -> DataFrame:
    """Add the parsed action fields, the event-time text and ``reject_reason``.

    Added columns: ``project``, ``content_ok`` (content readable as an object),
    ``time_text``, ``user_id``, ``article_id``, ``action`` and ``reject_reason``
    (null for accepted rows).  The raw columns are kept.
    """
    step = parse_once(raw, _ENVELOPE, object_fields(F.col("value"), ["project", "content"]))
    value_ok = is_object(F.col(_ENVELOPE))
    content_text = field(F.col(_ENVELOPE), "content")
    step = parse_once(step, _CONTENT, object_fields(content_text, ["event", "time", "properties"]))
    content_ok = is_object(F.col(_CONTENT))
    props_text = field(F.col(_CONTENT), "properties")
    step = parse_once(step, _PROPS, object_fields(props_text, ["userId", "article_id"]))
    props_ok = is_object(F.col(_PROPS))

    reason = (
        F.when(~value_ok, F.lit(MALFORMED_JSON))
        .when(content_text.isNull() | (content_text == ""), F.lit(MISSING_CONTENT))
        .when(~content_ok, F.lit(MALFORMED_JSON))
        .when(props_text.isNull(), F.lit(MISSING_PROPERTIES))
        .when(~props_ok, F.lit(MALFORMED_JSON))
    )
    return step.select(
        *RAW_COLUMNS,
        field(F.col(_ENVELOPE), "project").alias("project"),
        content_ok.alias("content_ok"),
        field(F.col(_CONTENT), "time").alias("time_text"),
        field(F.col(_PROPS), "userId").alias("user_id"),
        field(F.col(_PROPS), "article_id").alias("article_id"),
        field(F.col(_CONTENT), "event").alias("action"),
        reason.alias("reject_reason"),
    )


def accepted_actions(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("reject_reason").isNull())


def parse_actions(raw: DataFrame) -> DataFrame:
    """User, article and action of every readable user-action message."""
    return accepted_actions(annotate_actions(raw)).select(*ACTION_COLUMNS)


def reject_actions(raw: DataFrame) -> DataFrame:
    """Unreadable user-action messages, raw columns plus one ``reject_reason``."""
    return annotate_actions(raw).where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason")


def annotate_experiments(raw: DataFrame) -> DataFrame:
    parsed = object_fields(F.col("value"), ["userid", "domain_name", "experiment_name"])
    step = parse_once(raw, _ENVELOPE, parsed)
    ok = is_object(F.col(_ENVELOPE))
    return step.select(
        *RAW_COLUMNS,
        field(F.col(_ENVELOPE), "userid").alias("user_id"),
        field(F.col(_ENVELOPE), "domain_name").alias("domain_name"),
        field(F.col(_ENVELOPE), "experiment_name").alias("experiment_name"),
        F.when(~ok, F.lit(MALFORMED_JSON)).alias("reject_reason"),
    )


def parse_experiments(raw: DataFrame) -> DataFrame:
    """User, domain and experiment of every assignment message that is a JSON object.

    The user key is spelled ``userid`` here, unlike ``userId`` in actions.
    """
    return annotate_experiments(raw).where(F.col("reject_reason").isNull()).select(*EXPERIMENT_COLUMNS)


def reject_experiments(raw: DataFrame) -> DataFrame:
    """Assignment messages that are not JSON objects, reason ``malformed_json``."""
    return (
        annotate_experiments(raw)
        .where(F.col("reject_reason").isNotNull())
        .select(*RAW_COLUMNS, "reject_reason")
    )


