"""Event-time watermarks over recorded streams, and the three tests for "late".

A recorded stream has no wall clock, so the watermark a row sees is defined from the
rows that arrived before it: ``wm = max(event time of rows with a smaller seq) - delay``
over all keys, null for the first row (null is never late).  The running maximum is
computed with the bucketed two-level scheme of :mod:`eventflow.operators.ordered`, so
no step sorts the whole table in one task.

Three different rules use it and must stay separate:

* :func:`is_behind_watermark` -- the row itself is behind (``ts < wm``), even if its
  window is still open;
* :func:`window_closed` -- the row's window has fired (``end - 1 <= wm``);
* the same with allowed lateness (``end - 1 + lateness <= wm``): the row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordered import BUCKET, add_order_buckets, running_aggregate


def with_max_event_time(df: DataFrame, ts: str = "ts_ms", order: str = "seq",
                        out: str = "max_ts_before", marker: Column | None = None,
                        inclusive: bool = False) -> DataFrame:
    """Add the largest event time among earlier rows (or up to this row, inclusive).

    With ``marker``, only rows where it is true advance the maximum (a punctuated
    watermark); other rows still receive the value.
    """
    bucketed, k = add_order_buckets(df, order)
    value = F.col(ts) if marker is None else F.when(marker, F.col(ts))
    result = running_aggregate(bucketed, [order], value, "max", out,
                               inclusive=inclusive, n_buckets=k)
    return result.drop(BUCKET)


def with_watermark(df: DataFrame, delay_ms: int, ts: str = "ts_ms", order: str = "seq",
                   out: str = "wm_ms", marker: Column | None = None) -> DataFrame:
    """Add the bounded-delay watermark each row sees: earlier maximum minus ``delay_ms``."""
    tmp = f"{out}_max"
    result = with_max_event_time(df, ts=ts, order=order, out=tmp, marker=marker)
    return result.withColumn(out, F.col(tmp) - F.lit(delay_ms)).drop(tmp)


def is_behind_watermark(ts: Column, wm: Column) -> Column:
    """The row's own event time is behind the watermark; null watermark is never late."""
    return F.coalesce(ts < wm, F.lit(False))


def window_closed(end: Column, wm: Column, lateness_ms: int = 0) -> Column:
    """The window ending at ``end`` has fired (plus lateness) under watermark ``wm``."""
    return F.coalesce(end - F.lit(1) + F.lit(lateness_ms) <= wm, F.lit(False))
