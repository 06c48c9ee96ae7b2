"""Jobs over the page-edit feed, windowed by processing time (``arrival_ms``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import window_end
from eventflow.operators.gaps import page_totals, session_pages, sessions
from eventflow.sources.tables import read_table


def page_edits(spark: SparkSession, base: str) -> DataFrame:
    """The page-edit feed table."""
    return read_table(spark, base, "page_edits")


def edit_byte_totals_job(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Signed total of bytes changed per editor and 5-second processing-time window."""
    rows = page_edits(spark, base).where(F.col("user").isNotNull() & F.col("byte_diff").isNotNull())
    return rows.groupBy("user", window_end(F.col("arrival_ms"), size_ms).alias("window_end_ms")) \
        .agg(F.sum(F.col("byte_diff").cast("bigint")).alias("byte_total"))


EDIT_BYTE_TOTALS_JOB_SQL = """
SELECT "user", arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       sum(byte_diff::BIGINT) AS byte_total
FROM page_edits WHERE "user" IS NOT NULL AND byte_diff IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_editors_per_window(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct editors per one-minute processing-time window."""
    rows = page_edits(spark, base).where(F.col("user").isNotNull())
    return rows.groupBy(window_end(F.col("arrival_ms"), 60_000).alias("window_end_ms")).agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("distinct_users"))


def editor_session_job(spark: SparkSession, base: str) -> DataFrame:
    """Editing sessions per user: edits at most five minutes apart, with pages touched and bytes changed."""
    return sessions(session_pages(page_totals(page_edits(spark, base))))


EDITOR_SESSION_JOB_SQL = """
WITH e AS (SELECT *, CASE WHEN arrival_ms - lag(arrival_ms) OVER (PARTITION BY "user" ORDER BY arrival_ms, seq) <= 300000
                          THEN 0 ELSE 1 END AS starts FROM page_edits WHERE "user" IS NOT NULL),
n AS (SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY arrival_ms, seq) AS session FROM e)
SELECT "user", min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms, count(*) AS edits,
       count(DISTINCT title) AS pages, sum(coalesce(byte_diff, 0))::BIGINT AS byte_diff
FROM n GROUP BY "user", session
"""
