"""Reports over parsed clicks and actions: windows, days, hours, skew, quantiles.

Every report is a grouped aggregate that Spark combines partially before the
shuffle; distinct counts use Spark's two-level distinct aggregation, and the
top-k reports use a ranked window whose limit Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.clock import CHINA_ZONE, bucket_index, floor_ms, from_ms, local_date, utc_hour
from clickflow.operators.windows import running_counts

HOUR_MS = 3_600_000
# percentile_approx accuracy: rank error is at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def action_mix_per_window(stamped_actions: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Actions of every kind per event-time window, with distinct users.

    Input: accepted actions carrying ``event_ms`` (rows without one are left out).
    """
    rows = stamped_actions.where(F.col("event_ms").isNotNull()).withColumn(
        "_w", floor_ms(F.col("event_ms"), window_ms)
    )
    return rows.groupBy("_w", "action").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("user_id").alias("users")
    ).select(from_ms(F.col("_w")).alias("window_start"), "action", "actions", "users")


def article_clicks_per_window(clicks: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Clicks per article per arrival-time window, with distinct clicking users."""
    rows = clicks.withColumn("_w", floor_ms(F.unix_millis("arrival_ts"), window_ms))
    return rows.groupBy("_w", "article_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    ).select(from_ms(F.col("_w")).alias("window_start"), "article_id", "clicks", "users")


def daily_user_clicks(clicks: DataFrame, zone: str = CHINA_ZONE) -> DataFrame:
    """Clicks and distinct articles per user per calendar day in ``zone``."""
    return (
        clicks.withColumn("dt", local_date(F.col("arrival_ts"), zone))
        .groupBy("dt", "user_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("article_id").alias("articles"))
    )


def hourly_clickers(clicks: DataFrame) -> DataFrame:
    """Exact clicks and distinct clicking users per UTC hour of arrival."""
    return clicks.groupBy(utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    )


def distinct_clickers_approx(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Clicks and estimated distinct users per UTC hour of arrival (HyperLogLog++)."""
    return clicks.groupBy(utc_hour(F.col("arrival_ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("clicks"), F.approx_count_distinct("user_id", rsd).alias("users_approx")
    )


def top_clickers(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most clicks, with their share of all clicks."""
    per_user = running_counts(clicks).withColumnRenamed("cnt", "clicks")
    # The total comes from the per-user counts, so both branches share one
    # aggregation exchange and the clicks are read once.
    total = per_user.select(F.sum("clicks")).scalar()
    top = per_user.orderBy(F.col("clicks").desc(), F.col("user_id").asc()).limit(k)
    rank = Window.orderBy(F.col("clicks").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "user_id",
        "clicks",
        (F.col("clicks") / total).cast("double").alias("share"),
    )


def top_articles_per_day(clicks: DataFrame, k: int = 10, zone: str = CHINA_ZONE) -> DataFrame:
    """Per calendar day in ``zone``: the ``k`` most clicked articles (exact counts)."""
    per_article = (
        clicks.withColumn("dt", local_date(F.col("arrival_ts"), zone))
        .groupBy("dt", "article_id")
        .agg(F.count(F.lit(1)).alias("clicks_approx"))
    )
    order = Window.partitionBy("dt").orderBy(F.col("clicks_approx").desc(), F.col("article_id").asc())
    ranked = per_article.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("dt", "rank", "article_id", "clicks_approx")


def clicks_per_user_quantiles(clicks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Users, total and largest all-time clicks per user, and approximate quantiles."""
    counts = running_counts(clicks)
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("total_clicks"),
        F.max("cnt").alias("max_clicks"),
        q.alias("_q"),
    ).select(
        "users",
        "total_clicks",
        "max_clicks",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def arrival_lag_quantiles(stamped: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Arrival lag behind own event time per source partition, plus all partitions.

    Input: action rows with ``own_ms``; only rows with their own time count.
    """
    rows = stamped.where(F.col("own_ms").isNotNull()).select(
        "src_part", (F.unix_millis("arrival_ts") - F.col("own_ms")).alias("lag_ms")
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.rollup("src_part").agg(
        F.count(F.lit(1)).alias("n"), F.max("lag_ms").alias("max_lag_ms"), q.alias("_q")
    ).select(
        "src_part",
        "n",
        "max_lag_ms",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
    )


def trending_articles(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC hour of arrival, the ``k`` articles whose clicks rise most above the day before.

    An article rises by 24 times its clicks of the hour less those of the 24 hours
    before; only risers are listed.  Clicks are counted per article and hour first, so the
    ordered steps see a row for each of those however many clicks it had.
    """
    hourly = clicks.groupBy("article_id", bucket_index(F.unix_millis("arrival_ts"), HOUR_MS).alias("h")).agg(F.count(F.lit(1)).alias("clicks"))
    day_before = F.sum("clicks").over(Window.partitionBy("article_id").orderBy("h").rangeBetween(-24, -1))
    rising = hourly.withColumn("day_before", F.coalesce(day_before, F.lit(0))).withColumn("rise", 24 * F.col("clicks") - F.col("day_before")).where("rise > 0")
    best = Window.partitionBy("h").orderBy(F.desc("rise"), "article_id")
    ranked = rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(from_ms(F.col("h") * HOUR_MS).alias("hour"), "rank", "article_id", "clicks", "day_before")
