"""Input-quality checks on the raw topics: offsets, repeated delivery, rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clock import utc_hour
from clickflow.functions.json_text import any_object, json_kind
from clickflow.operators.event_time import checkpointed
from clickflow.operators.parsing import BAD_TIME
from clickflow.schemas import RAW_COLUMNS


def offset_coverage(raw: DataFrame, topic: str) -> DataFrame:
    """Per source partition: rows, distinct offsets, range, gaps and replays."""
    per_offset = raw.groupBy("src_part", "seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("arrival_ts").alias("_last")
    )
    return per_offset.groupBy("src_part").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("offsets"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max("_last").alias("last_arrival"),
    ).select(
        F.lit(topic).alias("topic"),
        "src_part",
        "n_rows",
        "offsets",
        "first_seq",
        "last_seq",
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("offsets")).alias("missing"),
        (F.col("n_rows") - F.col("offsets")).alias("replayed"),
        "last_arrival",
    )


def duplicate_audit(raw: DataFrame, topic: str) -> DataFrame:
    """Rows, distinct rows, replayed rows and producer retries of one topic.

    A retry is an extra offset at which a partition holds a value it already held.
    """
    raw = raw.withColumn("value", F.sha2("value", 256))  # shuffle a digest, not the text
    exact = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    offsets_per_value = (
        raw.where(F.col("value").isNotNull())
        .select("src_part", "seq", "value")
        .distinct()
        .groupBy("src_part", "value")
        .agg(F.count(F.lit(1)).alias("_offsets"))
        .agg(F.coalesce(F.sum(F.col("_offsets") - 1), F.lit(0)).cast("long").alias("retried_values"))
    )
    return exact.select(
        F.lit(topic).alias("topic"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("replayed_rows"),
        offsets_per_value.scalar().alias("retried_values"),
    )


def reject_summary(timed_actions: DataFrame, experiment_rejects: DataFrame) -> DataFrame:
    """Rejected messages per topic, reason and UTC hour of arrival.

    ``timed_actions`` are parsed action rows with ``reject_reason`` and the
    ``bad_time`` flag (one parse gives both).  A message rejected by parsing
    counts only under its parsing reason, not again as ``bad_time``.
    """
    action_reason = F.coalesce(F.col("reject_reason"), F.when(F.col("bad_time"), F.lit(BAD_TIME)))
    rejected = (
        timed_actions.select(F.lit("action_log").alias("topic"), action_reason.alias("reject_reason"), "arrival_ts")
        .where(F.col("reject_reason").isNotNull())
        .unionByName(experiment_rejects.select(F.lit("abtest_log").alias("topic"), "reject_reason", "arrival_ts"))
    )
    return rejected.groupBy("topic", "reject_reason", utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rejects")
    )


_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def field_profile(raw: DataFrame, topic: str, nested: Sequence[str] = ()) -> DataFrame:
    """Every field of a topic's messages with its JSON types, frequency, and first and last arrival.

    ``nested`` names objects within each other that are listed as levels of their own,
    also where they were sent as text.  The result is worked out at once, because a repeated
    key is readable (its last value counts) only under a setting of the session.
    """
    rows = raw.select("arrival_ts", any_object(F.col("value")).alias("message"))
    levels = ["message", *nested]
    for outer, inner in zip(levels, nested, strict=False):
        value = F.try_element_at(outer, F.lit(inner))
        text = F.when(json_kind(value) == "string", F.try_variant_get(value, "$", "string"))
        rows = rows.withColumn(inner, F.coalesce(F.try_variant_get(value, "$", "map<string,variant>"), any_object(text)))
    each = F.array(*[F.struct(F.lit(level).alias("level"), F.col(level).alias("fields")) for level in levels])
    fields = rows.select("arrival_ts", F.inline(each)).select("arrival_ts", "level", F.explode("fields").alias("field", "value"))
    found = fields.groupBy(F.lit(topic).alias("topic"), "level", "field", json_kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen")
    )
    conf = raw.sparkSession.conf
    before = conf.get(_REPEATED_KEYS)
    conf.set(_REPEATED_KEYS, "true")
    try:
        return checkpointed(found)
    finally:
        conf.set(_REPEATED_KEYS, before)
