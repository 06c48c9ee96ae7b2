"""Silences and sessions: what the gaps between a key's rows tell.

Rows are ordered by arrival in buckets, so a key that holds much of the feed is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordered import BUCKET, add_order_buckets, next_value, previous_value, running_aggregate

SILENCE_MS = 60_000
SESSION_GAP_MS = 300_000


def silences(seen: DataFrame, now_ms: int | None, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Alerts for keys that sent nothing for ``silence_ms``, and reports of their return.

    ``seen`` holds id, arrival_ms and ``reported``, true if the silence after that sign of life is
    known already.  ``now_ms`` is the current time: later silences are not due.  Returns id,
    kind (``silent`` or ``back``), at_ms and last_seen_ms.
    """
    bucketed, _ = add_order_buckets(seen.where(F.col("id").isNotNull()), "arrival_ms", keys=["id"])
    signs = bucketed.groupBy("id", BUCKET, "arrival_ms").agg(F.max("reported").alias("reported"))
    followed = next_value(signs, ["arrival_ms"], "arrival_ms", "next_ms", keys=["id"])
    due = F.col("arrival_ms") + silence_ms
    silent = F.when(~F.col("reported") & (due <= F.lit(now_ms).cast("bigint")), F.struct(F.lit("silent").alias("kind"), due.alias("at_ms")))
    back = F.when(F.col("next_ms").isNotNull(), F.struct(F.lit("back").alias("kind"), F.col("next_ms").alias("at_ms")))
    quiet = followed.where(F.col("next_ms").isNull() | (F.col("next_ms") >= due))
    return quiet.select("id", F.col("arrival_ms").alias("last_seen_ms"), F.explode(F.array_compact(F.array(silent, back))).alias("alert")) \
        .select("id", "alert.kind", "alert.at_ms", "last_seen_ms")


def page_totals(edits: DataFrame) -> DataFrame:
    """Edits as the rows that :func:`sessions` takes; edits without a user are left out."""
    return edits.where(F.col("user").isNotNull()).select(
        "user", "title", "seq", F.col("arrival_ms").alias("first_ms"), F.col("arrival_ms").alias("last_ms"), F.lit(1).cast("bigint").alias("edits"),
        F.coalesce(F.col("byte_diff").cast("bigint"), F.lit(0).cast("bigint")).alias("byte_diff"))


def session_pages(totals: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The pages of each user's sessions, with ``start_ms`` and ``end_ms`` of the session.

    Rows at most ``gap_ms`` apart share a session.  A row may itself stand for several edits of a
    page, as long as no later row comes between them.
    """
    bucketed, k = add_order_buckets(totals, "last_ms", keys=["user"])
    order = ["last_ms", "seq"]
    before = previous_value(bucketed, order, "last_ms", "before_ms", keys=["user"], n_buckets=k)
    starts = before.withColumn("starts", F.when(F.col("first_ms") - F.col("before_ms") <= gap_ms, 0).otherwise(1))
    numbered = running_aggregate(starts, order, "starts", "sum", "session", keys=["user"], n_buckets=k)
    pages = numbered.groupBy("user", "session", "title").agg(
        F.max("seq").alias("seq"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("edits").alias("edits"), F.sum("byte_diff").alias("byte_diff"))
    spans = pages.groupBy("user", "session").agg(F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"))
    return pages.join(spans, ["user", "session"]).drop("session")


def sessions(pages: DataFrame) -> DataFrame:
    """One row per session: its span, edits, distinct pages and bytes changed."""
    return pages.groupBy("user", "start_ms", "end_ms").agg(
        F.sum("edits").alias("edits"), F.count(F.lit(1)).alias("pages"), F.sum("byte_diff").alias("byte_diff"))
