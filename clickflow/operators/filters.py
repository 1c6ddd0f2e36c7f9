"""Row filters on raw messages and parsed records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK = "AppClick"
VIEW = "AppView"
SHARE = "AppShare"
PROJECT = "newsearn"
CONTENT_RECOMMENDATION = "内容推荐"  # the "content recommendation" experiment domain
DEFAULT_RAW_TERMS = (PROJECT, CLICK)


def contains_all(text: Column, terms: Sequence[str]) -> Column:
    """True when ``text`` contains every term, case-sensitive; false for null text."""
    if not terms:
        return text.isNotNull()
    cond = reduce(lambda a, b: a & b, [text.contains(t) for t in terms])
    return F.coalesce(cond, F.lit(False))


def may_name(term: str) -> Column:
    r"""False for messages that can't hold ``term`` in any field, so that they needn't be parsed.

    ``term`` is of ASCII letters: JSON writes those as they are or as ``\u`` and a number.
    """
    return F.col("value").contains(term) | F.col("value").contains("\\u")


def raw_contains(raw: DataFrame, terms: Sequence[str] = DEFAULT_RAW_TERMS) -> DataFrame:
    """Raw messages whose text contains every term anywhere, before any parsing."""
    return raw.where(contains_all(F.col("value"), list(terms)))


def is_valid_click() -> Column:
    return F.col("user_id").isNotNull() & F.col("article_id").isNotNull() & (F.col("action") == F.lit(CLICK))


def valid_clicks(actions: DataFrame) -> DataFrame:
    """Genuine clicks: known user and article, action exactly ``AppClick``."""
    return actions.where(is_valid_click())


def known_users(actions: DataFrame) -> DataFrame:
    """Actions that name a user; article and action are not checked."""
    return actions.where(F.col("user_id").isNotNull())


def experiment_domain(experiments: DataFrame, domain: str = CONTENT_RECOMMENDATION) -> DataFrame:
    """Assignments of exactly one domain, with no trimming or folding."""
    return experiments.where(F.col("domain_name") == F.lit(domain))


def where_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Filter a table by a SQL predicate given as text, e.g. ``"name = 'Cris'"``."""
    return df.where(F.expr(predicate))
