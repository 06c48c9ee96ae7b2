"""Jobs over keyed numbers: the feedback loop, typed maps and flat-maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.iteration import countdown
from eventflow.sources.tables import read_table


def keyed_values(spark: SparkSession, base: str) -> DataFrame:
    """The keyed numbers table."""
    return read_table(spark, base, "keyed_values")


def countdown_iteration(spark: SparkSession, base: str, max_rounds: int = 100) -> DataFrame:
    """Feedback and exit rows of the subtract-one loop, tagged by ``is_exit``."""
    feedback, exits = countdown(keyed_values(spark, base), value="other", max_rounds=max_rounds)
    return feedback.unionByName(exits).select("seq", "round", "value", "is_exit")


COUNTDOWN_ITERATION_SQL = """
WITH RECURSIVE loop(seq, round, value, is_exit) AS (
  SELECT seq, 1, other::BIGINT - 1, other::BIGINT - 1 <= 0 FROM keyed_values WHERE other IS NOT NULL
  UNION ALL
  SELECT seq, round + 1, value - 1, value - 1 <= 0 FROM loop WHERE NOT is_exit AND round < 100
)
SELECT seq, round::INTEGER AS round, value, is_exit FROM loop
"""


def square_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each number's square (64-bit) and the pair (n, n), with declared result types."""
    n = F.col("other").cast("int")
    return keyed_values(spark, base).where(F.col("other").isNotNull()).select(
        "seq", n.alias("n"), (n.cast("bigint") * n.cast("bigint")).alias("square"),
        F.struct(n.alias("f0"), n.alias("f1")).alias("pair"))


SQUARE_NUMBERS_SQL = """
SELECT seq, other AS n, other::BIGINT * other::BIGINT AS square,
       {'f0': other, 'f1': other} AS pair
FROM keyed_values WHERE other IS NOT NULL
"""


def repeat_letter_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each number n as the text of n letters 'a' (empty for n <= 0)."""
    return keyed_values(spark, base).where(F.col("other").isNotNull()).select(
        "seq", F.repeat(F.lit("a"), F.greatest(F.col("other"), F.lit(0))).alias("text"))


REPEAT_LETTER_ROWS_SQL = """
SELECT seq, repeat('a', greatest(other, 0)) AS text FROM keyed_values WHERE other IS NOT NULL
"""
