"""Reports: clicks by day, hour, article, user and experiment; input audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import analytics, audit, experiments, filters, parsing, timeline
from clickflow.operators.event_time import stamp_event_time, with_own_time
from clickflow.plans import inputs
from clickflow.plans.tables import table_location
from clickflow.sources.topics import ACTION_TOPIC, EXPERIMENT_TOPIC


def article_clicks_per_window(spark: SparkSession, base_dir: str, window_ms: int = 3_600_000) -> DataFrame:
    """Clicks per article per arrival-time window, with distinct users."""
    return analytics.article_clicks_per_window(inputs.clicks(spark, base_dir), window_ms)


def daily_user_clicks(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Daily clicks and distinct articles per user, kept as a table by China date.

    A rerun replaces only the dates it covers.
    """
    path = path or table_location(spark, "daily_user_clicks", base_dir)
    daily = analytics.daily_user_clicks(inputs.clicks(spark, base_dir))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
    return spark.read.schema(daily.schema).parquet(path).select("dt", "user_id", "clicks", "articles")


def hourly_clickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact clicks and distinct clicking users per hour of arrival."""
    return analytics.hourly_clickers(inputs.clicks(spark, base_dir))


def top_clickers(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The users with most clicks and their share of all clicks."""
    return analytics.top_clickers(inputs.clicks(spark, base_dir), k)


def distinct_clickers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct clicking users per hour of arrival."""
    return analytics.distinct_clickers_approx(inputs.clicks(spark, base_dir))


def top_articles_approx(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The most clicked articles of each China-time day."""
    return analytics.top_articles_per_day(inputs.clicks(spark, base_dir), k)


def clicks_per_user_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew of all-time clicks per user: exact totals and approximate quantiles."""
    return analytics.clicks_per_user_quantiles(inputs.clicks(spark, base_dir))


def clicks_per_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment: assigned users, clicking users among them, their clicks."""
    return experiments.clicks_per_experiment(inputs.clicks(spark, base_dir), inputs.assignments(spark, base_dir))


def multi_experiment_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users assigned to more than one content-recommendation experiment."""
    return experiments.multi_experiment_users(inputs.assignments(spark, base_dir))


def latest_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's last-arrived content-recommendation assignment."""
    return experiments.latest_assignment(inputs.assignments(spark, base_dir))


def assignment_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's experiment history as validity intervals in arrival time."""
    return experiments.assignment_intervals(inputs.assignments(spark, base_dir))


def offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset gaps and replays per source partition of both topics."""
    return audit.offset_coverage(inputs.actions_raw(spark, base_dir), ACTION_TOPIC).unionByName(
        audit.offset_coverage(inputs.experiments_raw(spark, base_dir), EXPERIMENT_TOPIC)
    )


def duplicate_message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed rows and producer retries in both topics."""
    return audit.duplicate_audit(inputs.actions_raw(spark, base_dir), ACTION_TOPIC).unionByName(
        audit.duplicate_audit(inputs.experiments_raw(spark, base_dir), EXPERIMENT_TOPIC)
    )


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic, reason and hour of arrival."""
    timed = with_own_time(parsing.annotate_actions(inputs.actions_raw(spark, base_dir)))
    return audit.reject_summary(timed, parsing.reject_experiments(inputs.experiments_raw(spark, base_dir)))


def experiment_click_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per assigned user of each experiment within a day of assignment."""
    return experiments.click_lift(inputs.clicks(spark, base_dir), inputs.assignments(spark, base_dir))


def experiment_click_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click rate per day and experiment, by the experiment each user was in at that moment."""
    named = F.col("user_id").isNotNull() & F.col("article_id").isNotNull()
    actions = inputs.actions(spark, base_dir).where(named & F.col("action").isin(filters.CLICK, filters.VIEW))
    return experiments.click_rates(actions.withColumn("is_click", filters.is_valid_click()), inputs.assignments(spark, base_dir))


def user_visits(spark: SparkSession, base_dir: str, gap_ms: int = timeline.VISIT_GAP_MS) -> DataFrame:
    """Each user's visits, separated by half an hour without any action."""
    click = F.coalesce(filters.is_valid_click(), F.lit(False)).alias("is_click")
    stamped = stamp_event_time(inputs.actions_raw(spark, base_dir), "user_id", "article_id", click, "reject_reason")
    found = timeline.visits(stamped.where("reject_reason is null"), gap_ms)
    return found.select("user_id", "start_ms", "end_ms", "actions", "clicks", "articles")


def unique_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks with event time, each message once however often it was delivered."""
    click = F.coalesce(filters.is_valid_click() & F.col("reject_reason").isNull(), F.lit(False))
    digest = F.when(click, timeline.message_digest()).alias("digest")
    stamped = stamp_event_time(inputs.actions_raw(spark, base_dir), "user_id", "article_id", digest)
    clicks = stamped.where("digest is not null")
    return timeline.first_deliveries(clicks.select("src_part", "digest", "seq", "arrival_ts", "user_id", "article_id", "event_ms"))


def next_articles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The articles that most users click right after each article."""
    return timeline.next_articles(unique_clicks(spark, base_dir), k)


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's new clicking users that click again on later days."""
    return timeline.retention(inputs.clicks(spark, base_dir))


def trending_articles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each hour, the articles whose clicks rise most above their own level of the day before."""
    return analytics.trending_articles(inputs.clicks(spark, base_dir), k)


def experiment_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether an experiment's users click more or less than those of all others, beyond chance."""
    return experiments.click_significance(inputs.clicks(spark, base_dir), inputs.assignments(spark, base_dir))


def visit_funnel(spark: SparkSession, base_dir: str, steps: Sequence[str] = (filters.VIEW, filters.CLICK, filters.SHARE)) -> DataFrame:
    """How many visits of each day go from viewing to clicking to sharing."""
    stamped = stamp_event_time(inputs.actions_raw(spark, base_dir), "user_id", "action", "reject_reason")
    return timeline.visit_funnel(stamped.where("reject_reason is null"), steps)


def message_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that messages of both topics carry, to notice when producers change the format."""
    actions = audit.field_profile(inputs.actions_raw(spark, base_dir), ACTION_TOPIC, ["content", "properties"])
    return actions.unionByName(audit.field_profile(inputs.experiments_raw(spark, base_dir), EXPERIMENT_TOPIC))
