"""Shared input steps: the raw topics and their parsed, filtered forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import filters, parsing
from clickflow.sources.topics import ACTION_TOPIC, EXPERIMENT_TOPIC, read_topic


def actions_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, base_dir, ACTION_TOPIC)


def experiments_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, base_dir, EXPERIMENT_TOPIC)


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.parse_actions(actions_raw(spark, base_dir))


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.valid_clicks(parsing.parse_actions(actions_raw(spark, base_dir).where(filters.may_name(filters.CLICK))))


def experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.parse_experiments(experiments_raw(spark, base_dir))


def assignments(spark: SparkSession, base_dir: str, domain: str = filters.CONTENT_RECOMMENDATION) -> DataFrame:
    return filters.experiment_domain(experiments(spark, base_dir), domain)
