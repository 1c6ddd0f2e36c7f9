"""Parsing, filtering and rendering queries over the two topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import records
from clickflow.operators import filters, parsing
from clickflow.operators.conform import conform, target_definition
from clickflow.operators.event_time import bad_time_rejects, stamp_event_time
from clickflow.operators.joins import window_join as _window_join
from clickflow.operators.windows import arrival_time_counts as _arrival_counts
from clickflow.operators.windows import event_time_counts as _event_counts
from clickflow.plans import inputs
from clickflow.plans.tables import table_location
from clickflow.sources.tables import read_table


def parse_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User, article and action of every readable user-action message."""
    return inputs.actions(spark, base_dir)


def reject_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-action messages that cannot be read, each with its first reason."""
    return parsing.reject_actions(inputs.actions_raw(spark, base_dir))


def parse_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    """User, domain and experiment of every assignment message."""
    return inputs.experiments(spark, base_dir)


def reject_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment messages that are not JSON objects."""
    return parsing.reject_experiments(inputs.experiments_raw(spark, base_dir))


def raw_contains(spark: SparkSession, base_dir: str, terms: Sequence[str] = filters.DEFAULT_RAW_TERMS) -> DataFrame:
    """Raw action messages containing every term, before parsing."""
    return filters.raw_contains(inputs.actions_raw(spark, base_dir), terms)


def valid_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed actions that are genuine clicks with a known user and article."""
    return inputs.clicks(spark, base_dir)


def known_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed actions that name a user."""
    return filters.known_users(inputs.actions(spark, base_dir))


def experiment_domain(spark: SparkSession, base_dir: str, domain: str = filters.CONTENT_RECOMMENDATION) -> DataFrame:
    """Assignments of one experiment domain, by default content recommendation."""
    return inputs.assignments(spark, base_dir, domain)


def inherited_event_time(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Every action message with its own or inherited event time.

    Messages whose time is present but not an integer (``bad_time``) get no
    event time and are also written to a reject table (replaced on rerun).
    """
    stamped = stamp_event_time(inputs.actions_raw(spark, base_dir), "value")
    path = rejects_path or table_location(spark, "event_time_rejects", base_dir)
    bad_time_rejects(stamped).write.mode("overwrite").parquet(path)
    return stamped.select("value", "src_part", "seq", "arrival_ts", "event_ms")


def render_user_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed actions as ``UserAction{...}`` record text."""
    a = inputs.actions(spark, base_dir)
    return a.select(records.user_action_text(F.col("user_id"), F.col("article_id"), F.col("action")).alias("text"), "src_part", "seq")


def render_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed assignments as ``Experiment{...}`` record text."""
    e = inputs.experiments(spark, base_dir)
    return e.select(
        records.experiment_text(F.col("user_id"), F.col("domain_name"), F.col("experiment_name")).alias("text"),
        "src_part",
        "seq",
    )


def render_action_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time window counts as ``ActionStat{...}`` record text."""
    counts = _event_counts(inputs.actions_raw(spark, base_dir))
    return counts.select("window_start", "user_id", records.action_stat_text(F.col("user_id"), F.col("cnt")).alias("text"))


def key_value_pairs(spark: SparkSession, base_dir: str, window_ms: int = 5000) -> DataFrame:
    """Arrival-time window counts as key and value text for a key-value store."""
    counts = _arrival_counts(inputs.clicks(spark, base_dir), window_ms)
    return counts.select(F.col("user_id").alias("key"), F.col("cnt").cast("string").alias("value"), "window_start")


def conform_to_target(spark: SparkSession, base_dir: str, table: str = "exp_exposure", window_ms: int = 10_000) -> DataFrame:
    """Windowed attribution rows shaped to a target table's typed columns."""
    target = target_definition(read_table(spark, base_dir, "fact_columns"), table)
    pairs = _window_join(inputs.clicks(spark, base_dir), inputs.assignments(spark, base_dir), window_ms)
    return conform(pairs.drop("window_start"), target)
