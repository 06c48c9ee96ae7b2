"""Keyed tumbling-window aggregates over recorded streams, with late-data policies.

Windows are epoch-aligned ``[floor(t / size) * size, + size)`` and every result carries
``window_end_ms``.  A window with no rows emits nothing.  With a watermark delay, rows
whose window had already closed when they arrived are left out (or diverted, or used
for updates) exactly as a streaming job with that watermark would treat them when it
reads the table one row per micro-batch; the end of input closes every window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import window_end
from eventflow.operators.ordered import (BROADCAST_BUCKET_ROWS, add_order_buckets,
                                         running_aggregate)
from eventflow.operators.watermarks import window_closed, with_max_event_time, with_watermark
from eventflow.session import reuse_point

END = "window_end_ms"


def with_window_end(df: DataFrame, ts: str, size_ms: int, out: str = END) -> DataFrame:
    return df.withColumn(out, window_end(F.col(ts), size_ms))


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                       aggs: Sequence[Column], delay_ms: int | None = None,
                       order: str = "seq") -> DataFrame:
    """Aggregate ``aggs`` per key and tumbling window.

    With ``delay_ms``, a row is not counted when its window had closed under the
    watermark it saw (``window_end - 1 <= wm``).  Partial aggregation runs before the
    shuffle, so a hot key costs one partial row per task and window.
    """
    rows = with_window_end(df, ts, size_ms)
    if delay_ms is not None:
        rows = with_watermark(rows, delay_ms, ts=ts, order=order)
        rows = rows.where(~window_closed(F.col(END), F.col("wm_ms")))
    return rows.groupBy(*keys, END).agg(*aggs)


def on_time_rows(df: DataFrame, ts: str, size_ms: int, delay_ms: int, order: str = "seq") -> DataFrame:
    """The rows whose tumbling window was still open when they arrived."""
    rows = with_watermark(df, delay_ms, ts=ts, order=order)
    return rows.where(~window_closed(window_end(F.col(ts), size_ms), F.col("wm_ms"))).drop("wm_ms")


def late_side_split(df: DataFrame, key: str, ts: str, size_ms: int, delay_ms: int,
                    order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Counts of on-time rows per key and window, and the late rows routed aside.

    Returns ``(counts, late)``: counts of rows whose window was still open, and one row
    per row whose window had already closed.
    """
    rows = with_watermark(with_window_end(df, ts, size_ms), delay_ms, ts=ts, order=order)
    rows = rows.withColumn("is_late", window_closed(F.col(END), F.col("wm_ms")))
    counts = rows.where(~F.col("is_late")).groupBy(key, END).agg(F.count(F.lit(1)).alias("cnt"))
    late = rows.where(F.col("is_late"))
    return counts, late


def late_updates(df: DataFrame, key: str, ts: str, size_ms: int, delay_ms: int,
                 lateness_ms: int, order: str = "seq") -> DataFrame:
    """Window counts with allowed lateness: a first result, then one update per late row.

    A window fires once when the watermark passes ``end - 1`` (count of its on-time
    rows, kind ``first``).  Each later row with ``end - 1 <= wm < end - 1 + lateness``
    joins and fires again at once with the cumulative count (``update``, or ``first``
    when the window never fired).  Rows beyond the lateness are dropped.  All on-time
    rows of a window precede its late rows, because the watermark never decreases.
    """
    rows = with_watermark(with_window_end(df, ts, size_ms), delay_ms, ts=ts, order=order)
    rows = rows.where(~window_closed(F.col(END), F.col("wm_ms"), lateness_ms))
    rows = rows.withColumn("on_time", ~window_closed(F.col(END), F.col("wm_ms")))
    on_time = rows.where("on_time").groupBy(key, END).agg(F.count(F.lit(1)).alias("n_on_time"))
    firsts = on_time.select(key, END, F.col("n_on_time").alias("cnt"), F.lit("first").alias("kind"))
    late = rows.where(~F.col("on_time")).join(on_time, [key, END], "left")
    per_window = Window.partitionBy(key, END).orderBy(order)
    late = late.withColumn("rank", F.row_number().over(per_window))
    base = F.coalesce(F.col("n_on_time"), F.lit(0))
    updates = late.select(
        key, END, (base + F.col("rank")).alias("cnt"),
        F.when((base == 0) & (F.col("rank") == 1), F.lit("first"))
         .otherwise(F.lit("update")).alias("kind"))
    return firsts.unionByName(updates)


def early_counts(df: DataFrame, key: str, ts: str, size_ms: int, delay_ms: int,
                 every_ms: int = 1000, order: str = "seq") -> DataFrame:
    """Cumulative counts while a window is open, at most once per watermark interval.

    After each row the watermark becomes ``max(ts so far) - delay``.  A row is dropped
    when the watermark before it had reached its window's ``end - 1``; otherwise it
    joins (opening) the window.  At each watermark change ``w``: an open window with
    ``w >= end - 1`` emits its final count and closes; otherwise it emits an early count
    when ``w`` entered a new ``every_ms`` interval since the watermark it last reported
    (or opened under).  The end of input closes open windows with a null watermark.

    Which watermark changes enter a new interval does not depend on the window, so
    they form one global table of *ticks* (at most one per interval).  A window's early
    results are the ticks between its opening and its close, found by an equi-join on
    the interval number; its final result is the first row whose event time reaches
    ``end - 1 + delay``, found by a suffix minimum over event-time order.
    """
    rows = with_max_event_time(df, ts=ts, order=order, out="max_before")
    early, windows = early_firings(rows, key, ts, size_ms, delay_ms, every_ms, order)
    final = windows.select(key, END, "wm_ms", "cnt", F.lit(True).alias("is_final"))
    return early.withColumn("is_final", F.lit(False)).unionByName(final)


def early_firings(rows: DataFrame, key: str, ts: str, size_ms: int, delay_ms: int, every_ms: int, order: str = "seq",
                  opened: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Early results of all windows, and the windows with the watermark that closed them.

    ``rows`` carry ``max_before``, the largest event time before them.  ``opened`` holds windows
    that earlier rows opened: key, window_end_ms, cnt and open_wm, the watermark they opened
    under.  The second frame has the same columns and ``wm_ms``, null while a window is open.
    """
    rows = rows.withColumn(END, window_end(F.col(ts), size_ms))
    rows = rows.withColumn("wm_before", F.col("max_before") - F.lit(delay_ms))
    rows = rows.withColumn("wm_after", F.greatest(F.col("max_before"), F.col(ts)) - F.lit(delay_ms))
    rows = reuse_point(rows.select(key, order, ts, END, "wm_before", "wm_after"))

    # Watermark changes and the ticks among them.
    changes = rows.where(F.col("wm_before").isNull() | (F.col("wm_after") > F.col("wm_before")))
    ticks = changes.where(
        F.col("wm_before").isNull()
        | (F.floor(F.col("wm_after") / every_ms) > F.floor(F.col("wm_before") / every_ms))
    ).select(F.col(order).alias("tick_seq"), F.col("wm_after").alias("tick_wm"),
             F.floor(F.col("wm_after") / every_ms).alias("tick_slot"))

    # Rows that join their window (the window was not yet closed when they arrived).
    joined = rows.where(~window_closed(F.col(END), F.col("wm_before"))).select(
        key, END, F.col(order).alias("at_seq"), F.lit(1).cast("bigint").alias("weight"), F.col("wm_before").alias("open_wm"))
    if opened is not None:
        # An open window counts as a row of its own, before all others.
        joined = joined.unionByName(opened.select(
            key, END, F.lit(-(1 << 63)).alias("at_seq"), F.col("cnt").alias("weight"), "open_wm"))
    windows = joined.groupBy(key, END).agg(
        F.min_by(F.col("open_wm"), F.col("at_seq")).alias("open_wm"), F.sum("weight").alias("cnt"))

    # Final firing: the first row (in seq order) whose event time reaches end - 1 + delay.
    # It raises the watermark, so only such rows are looked at.
    finals = first_row_reaching(changes.select(order, ts), windows.select(key, END),
                                 F.col(END) - 1 + F.lit(delay_ms), order, ts)
    closed = windows.join(finals, [key, END], "left").select(
        key, END, "cnt", "open_wm", (F.col("final_ts") - F.lit(delay_ms)).alias("wm_ms"))

    # Early firings: ticks after the opening and before the close.
    tick_stats = ticks.agg(F.min("tick_slot").alias("s"), F.max("tick_slot").alias("last"),
                           F.count(F.lit(1)).alias("n")).first()
    n_ticks = tick_stats["n"]
    first_slot, last_slot = (F.lit(tick_stats[name]).cast("bigint") for name in ("s", "last"))
    lo = F.greatest(F.floor(F.col("open_wm") / every_ms) + 1, first_slot)
    # No tick lies beyond the last one, however far ahead a window ends.
    hi = F.least(F.floor((F.col(END) - 2) / every_ms), last_slot)
    slots = windows.select(
        key, END,
        F.explode(F.when((lo <= hi) & last_slot.isNotNull(), F.sequence(lo, hi))
                  .otherwise(F.array().cast("array<bigint>"))).alias("tick_slot"))
    tick_table = F.broadcast(ticks) if n_ticks <= BROADCAST_BUCKET_ROWS else ticks
    early = slots.join(tick_table, "tick_slot").where(F.col("tick_wm") < F.col(END) - 1)

    # Count at each early firing: joined rows of the window up to the tick's row.
    marks = early.select(key, END, F.col("tick_seq").alias("at_seq"), F.lit(0).cast("bigint").alias("weight"), F.col("tick_wm"))
    data = joined.select(key, END, "at_seq", "weight", F.lit(None).cast("bigint").alias("tick_wm"))
    per_window = (Window.partitionBy(key, END).orderBy("at_seq", F.col("tick_wm").isNotNull())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = data.unionByName(marks).withColumn("cnt", F.sum("weight").over(per_window))
    return counted.where(F.col("tick_wm").isNotNull()).select(key, END, F.col("tick_wm").alias("wm_ms"), "cnt"), closed


def first_row_reaching(rows: DataFrame, probes: DataFrame, threshold: Column,
                        order: str, ts: str) -> DataFrame:
    """For each probe, event time and order of the earliest row (by ``order``) with ts >= threshold.

    A suffix minimum of (seq, ts) over descending event time, with probes placed after
    rows of equal time so they see them; computed with the bucketed running aggregate.
    """
    probe_cols = [c for c in probes.columns]
    data = rows.select(F.col(ts).alias("_t"), F.lit(0).alias("_probe"),
                       F.struct(F.col(order).alias("s"), F.col(ts).alias("t")).alias("_hit"),
                       *[F.lit(None).cast(dt).alias(c) for c, dt in probes.dtypes])
    asks = probes.select(threshold.alias("_t"), F.lit(1).alias("_probe"),
                         F.lit(None).cast("struct<s:bigint,t:bigint>").alias("_hit"),
                         *probe_cols)
    union = data.unionByName(asks).withColumn("_neg_t", -F.col("_t"))
    bucketed, k = add_order_buckets(union, "_neg_t")
    result = running_aggregate(bucketed, ["_neg_t", "_probe"], "_hit", "min", "_first",
                               inclusive=True, n_buckets=k)
    return result.where(F.col("_probe") == 1).select(
        *probe_cols, F.col("_first.t").alias("final_ts"), F.col("_first.s").alias("final_seq"))
