"""Feedback loops: apply a step each round, feed some results back, let the rest exit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RoundLimitError(RuntimeError):
    """The loop still had rows to feed back when the round limit was reached."""


def countdown(df: DataFrame, value: str = "other", order: str = "seq",
              max_rounds: int = 100) -> tuple[DataFrame, DataFrame]:
    """The subtract-one loop, expanded in one pass: returns ``(feedback, exits)``.

    A start value ``v >= 1`` feeds back ``v-1, ..., 1`` and exits with 0; ``v <= 0``
    exits at once with ``v - 1``.  The number of rounds is known per row, so the loop
    is a ``sequence``/``explode`` instead of one job per round.  A row needing more
    than ``max_rounds`` rounds fails the job from inside the task.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, F.col(value).cast("bigint").alias("_v"))
    rounds = F.greatest(F.col("_v"), F.lit(1))
    guarded = F.when(rounds > max_rounds, F.raise_error(F.concat(
        F.lit(f"round limit {max_rounds} reached for start value "), F.col("_v").cast("string")))
    ).otherwise(rounds)
    steps = rows.select(order, "_v", F.explode(F.sequence(F.lit(1).cast("bigint"), guarded)).alias("round"))
    steps = steps.select(order, F.col("round").cast("int").alias("round"),
                         (F.col("_v") - F.col("round")).alias("value"))
    steps = steps.withColumn("is_exit", F.col("value") <= 0)
    return steps.where(~F.col("is_exit")), steps.where(F.col("is_exit"))


def iterate_rows(df: DataFrame, value: str, step: Callable[[Column], Column],
                 feed_back: Callable[[Column], Column], order: str = "seq",
                 max_rounds: int = 100, checkpoint_every: int = 10) -> tuple[DataFrame, DataFrame]:
    """A general feedback loop for steps with no closed form: one Spark job per round.

    Each round applies ``step`` to every value still in the loop; results where
    ``feed_back`` holds go round again, the others exit.  The lineage is cut with a
    reliable checkpoint every ``checkpoint_every`` rounds (the session must name a
    checkpoint folder).  Raises :class:`RoundLimitError` if rows remain after
    ``max_rounds`` rounds.
    """
    current = df.select(order, F.col(value).alias("value"))
    feedback, exits = [], []
    for r in range(1, max_rounds + 1):
        stepped = current.select(order, F.lit(r).alias("round"), step(F.col("value")).alias("value"))
        if r % checkpoint_every == 0:
            stepped = stepped.checkpoint()
        again = stepped.where(feed_back(F.col("value")))
        feedback.append(again)
        exits.append(stepped.where(~feed_back(F.col("value"))))
        if again.isEmpty():
            return _union(feedback), _union(exits)
        current = again
    raise RoundLimitError(f"rows still in the loop after {max_rounds} rounds")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
