"""Event-time windows on a stream that equal the recorded jobs, however the input is cut.

A row is late by the watermark of the rows before it, in its own micro-batch too.  Partial
results of open windows are carried to the next batch; a window is published once the watermark
of all rows has passed it, whichever sensor sent them.  ``finish_windows`` publishes the windows
still open when a feed has ended.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import window_end
from eventflow.operators.watermarks import window_closed, with_max_event_time
from eventflow.operators.windows import END, early_firings, first_row_reaching
from eventflow.session import reuse_point
from eventflow.streaming.carried import Publish, Step, Tables, finish, start_carrying

CLOCK_SCHEMA = "max_ts bigint"
MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


class WindowJob(NamedTuple):
    """What a window job keeps, counts and publishes.

    ``partials`` names aggregates of a batch's rows with the way two of them merge (sum, min or
    max); ``results`` are columns over them.  ``late`` lists the columns of late rows to publish.
    With a ``marker`` only the rows it holds for advance the watermark, and each window carries
    ``closed_by_seq``, the marker row that closed it.
    """

    keys: dict[str, str]
    ts: str
    size_ms: int
    delay_ms: int
    partials: dict[str, tuple[Column, str, str]]
    results: dict[str, Column]
    late: dict[str, str] = {}
    marker: Column | None = None

    def schemas(self) -> dict[str, str]:
        ddl = lambda columns: ", ".join(f"{name} {kind}" for name, kind in columns.items())
        windows = {**self.keys, END: "bigint", **{name: kind for name, (_, _, kind) in self.partials.items()}, "closed": "boolean"}
        windows |= {"closed_by_seq": "bigint"} if self.marker is not None else {}
        found = {"windows": ddl(windows), "clock": CLOCK_SCHEMA}
        return found | ({"late": ddl({**self.late, END: "bigint"})} if self.late else {})


def largest_event_time(clock: DataFrame) -> int | None:
    return clock.agg(F.max("max_ts")).first()[0]


def clock_after(rows: DataFrame, ts: str, before: int | None) -> int | None:
    """The largest event time seen after a batch."""
    last = rows.agg(F.max(ts)).first()[0]
    return before if last is None else last if before is None else max(before, last)


def with_carried_maximum(rows: DataFrame, before: int | None, ts: str, order: str = "seq", marker: Column | None = None) -> DataFrame:
    """Add ``max_before``: the largest event time before each row, in earlier batches too."""
    seen = with_max_event_time(rows, ts=ts, order=order, out="max_before", marker=marker)
    return seen.withColumn("max_before", F.greatest(F.col("max_before"), F.lit(before).cast("bigint")))


def clock_table(rows: DataFrame, after: int | None) -> DataFrame:
    return rows.sparkSession.createDataFrame([(after,)], CLOCK_SCHEMA)


def window_step(job: WindowJob, order: str = "seq") -> Step:
    """Merge a batch's on-time rows into the open windows and mark those that its watermark closes."""
    keys = [*job.keys, END]

    def step(rows: DataFrame, carried: Tables) -> Tables:
        before = largest_event_time(carried["clock"])
        clock_rows = rows if job.marker is None else rows.where(job.marker)
        after = clock_after(clock_rows, job.ts, before)
        seen = with_carried_maximum(rows, before, job.ts, order, job.marker).withColumn(END, window_end(F.col(job.ts), job.size_ms))
        seen = seen.withColumn("is_late", window_closed(F.col(END), F.col("max_before") - job.delay_ms))
        new = seen.where(~F.col("is_late")).groupBy(*keys).agg(*[column.alias(name) for name, (column, _, _) in job.partials.items()])
        waiting = carried["windows"].where(~F.col("closed")).select(*new.columns)
        merged = waiting.unionByName(new).groupBy(*keys).agg(
            *[MERGES[how](name).alias(name) for name, (_, how, _) in job.partials.items()])
        if job.marker is not None:
            closers = first_row_reaching(clock_rows.select(order, job.ts), merged.select(END).distinct(),
                                         F.col(END) - 1 + job.delay_ms, order, job.ts)
            merged = merged.join(closers.select(END, F.col("final_seq").alias("closed_by_seq")), END, "left")
        tables = {"windows": merged.withColumn("closed", window_closed(F.col(END), F.lit(after).cast("bigint") - job.delay_ms)),
                  "clock": clock_table(rows, after)}
        return tables | ({"late": seen.where("is_late").select(*job.late, END)} if job.late else {})

    return step


def publish_windows(job: WindowJob, closed: bool) -> Publish:
    """Rows for the outputs: the windows that a batch closed, or those still open."""
    def publish(tables: Tables) -> Tables:
        rows = tables["windows"].where(F.col("closed") == closed)
        outputs = {"windows": rows.select(*job.keys, END, *[column.alias(name) for name, column in job.results.items()])}
        return outputs | ({"late": tables["late"]} if job.late and closed else {})

    return publish


def start_windows(rows: DataFrame, job: WindowJob, sinks: dict[str, str], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to ``sinks['windows']``, and rows of closed windows to ``sinks['late']``."""
    return start_carrying(rows, window_step(job), publish_windows(job, True), job.schemas(), sinks, checkpoint, available_now)


def finish_windows(spark: SparkSession, job: WindowJob, sinks: dict[str, str], checkpoint: str) -> None:
    """Publish the windows still open at the end of a feed."""
    finish(spark, publish_windows(job, False), job.schemas(), sinks, checkpoint)


# Allowed lateness: a first result, then one for each late row that is still accepted.

UPDATE_SCHEMAS = {"windows": f"id string, {END} bigint, cnt bigint, fired boolean",
                  "firings": f"id string, {END} bigint, cnt bigint, kind string", "clock": CLOCK_SCHEMA}


def late_update_step(ts: str, size_ms: int, delay_ms: int, lateness_ms: int, order: str = "seq") -> Step:
    """Count windows and fire each when its watermark passes, then again for every accepted late row."""
    def step(rows: DataFrame, carried: Tables) -> Tables:
        before = largest_event_time(carried["clock"])
        after = clock_after(rows, ts, before)
        now = F.lit(after).cast("bigint") - delay_ms
        seen = with_carried_maximum(rows, before, ts, order).withColumn(END, window_end(F.col(ts), size_ms))
        seen = seen.withColumn("wm", F.col("max_before") - delay_ms).where(~window_closed(F.col(END), F.col("wm"), lateness_ms))
        seen = reuse_point(seen.select("id", END, order, window_closed(F.col(END), F.col("wm")).alias("is_late")))
        new = seen.groupBy("id", END).agg(F.count_if(~F.col("is_late")).alias("cnt"), F.count_if("is_late").alias("late_cnt"),
                                          F.lit(False).alias("fired"))
        kept = carried["windows"].withColumn("late_cnt", F.lit(0).cast("bigint"))
        windows = kept.unionByName(new).groupBy("id", END).agg(
            F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"), F.max("fired").alias("fired"))
        windows = reuse_point(windows)
        firsts = windows.where(~F.col("fired") & (F.col("cnt") > 0) & window_closed(F.col(END), now)).select(
            "id", END, "cnt", F.lit("first").alias("kind"))
        rank = F.row_number().over(Window.partitionBy("id", END).orderBy(order))
        updates = seen.where("is_late").withColumn("rank", rank).join(windows, ["id", END]).select(
            "id", END, (F.col("cnt") + F.col("rank")).alias("cnt"),
            F.when((F.col("cnt") == 0) & (F.col("rank") == 1), "first").otherwise("update").alias("kind"))
        left = windows.where(~window_closed(F.col(END), now, lateness_ms)).select(
            "id", END, (F.col("cnt") + F.col("late_cnt")).alias("cnt"), (F.col("fired") | window_closed(F.col(END), now)).alias("fired"))
        return {"windows": left, "firings": firsts.unionByName(updates), "clock": clock_table(rows, after)}

    return step


def publish_updates(tables: Tables) -> Tables:
    return {"counts": tables["firings"]}


def finish_updates(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Publish the first results of windows that no watermark closed."""
    last = lambda tables: {"counts": tables["windows"].where(~F.col("fired")).select("id", END, "cnt", F.lit("first").alias("kind"))}
    finish(spark, last, UPDATE_SCHEMAS, {"counts": sink}, checkpoint)


# Early results: cumulative counts while a window is open, then the final one.

EARLY_SCHEMAS = {"windows": f"id string, {END} bigint, cnt bigint, open_wm bigint, wm_ms bigint",
                 "early": f"id string, {END} bigint, wm_ms bigint, cnt bigint", "clock": CLOCK_SCHEMA}


def early_count_step(ts: str, size_ms: int, delay_ms: int, every_ms: int, order: str = "seq") -> Step:
    """Early results at the ticks of a batch; windows carry their count and opening watermark."""
    def step(rows: DataFrame, carried: Tables) -> Tables:
        before = largest_event_time(carried["clock"])
        seen = with_carried_maximum(rows, before, ts, order)
        early, windows = early_firings(seen, "id", ts, size_ms, delay_ms, every_ms, order, carried["windows"].where("wm_ms is null"))
        return {"windows": windows, "early": early, "clock": clock_table(rows, clock_after(rows, ts, before))}

    return step


def _early_columns(windows: DataFrame, final: bool) -> DataFrame:
    return windows.select("id", END, "wm_ms", "cnt", F.lit(final).alias("is_final"))


def publish_early(tables: Tables) -> Tables:
    return {"counts": _early_columns(tables["early"], False).unionByName(
        _early_columns(tables["windows"].where("wm_ms is not null"), True))}


def finish_early(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Publish the final counts of windows that no watermark closed."""
    last = lambda tables: {"counts": _early_columns(tables["windows"].where("wm_ms is null"), True)}
    finish(spark, last, EARLY_SCHEMAS, {"counts": sink}, checkpoint)


# A caller's functions, run once on each window that closed.

WindowFunction = Callable[[DataFrame], DataFrame]


class CallerWindows(NamedTuple):
    """A caller's function over event-time windows.

    ``columns`` are those of the rows it needs, the event time ``ts`` among them.  ``apply`` takes all
    on-time rows of closed windows, for example through :func:`eventflow.operators.udf.window_apply` or
    :func:`eventflow.operators.udf.window_aggregate` with the same ``ts`` and ``size_ms``.
    """

    columns: dict[str, str]
    ts: str
    size_ms: int
    delay_ms: int
    apply: WindowFunction

    def schemas(self) -> dict[str, str]:
        columns = ", ".join(f"{name} {kind}" for name, kind in self.columns.items())
        return {"rows": f"{columns}, {END} bigint, closed boolean", "clock": CLOCK_SCHEMA}

    def publish(self, closed: bool) -> Publish:
        return lambda tables: {"windows": self.apply(tables["rows"].where(F.col("closed") == closed).select(*self.columns))}


def start_window_function(rows: DataFrame, job: CallerWindows, sink: str, checkpoint: str, order: str = "seq",
                          available_now: bool = True) -> StreamingQuery:
    """Keep the rows of open windows and append the function's result for each window as it closes."""
    def step(batch: DataFrame, carried: Tables) -> Tables:
        before = largest_event_time(carried["clock"])
        after = clock_after(batch, job.ts, before)
        seen = with_carried_maximum(batch, before, job.ts, order).withColumn(END, window_end(F.col(job.ts), job.size_ms))
        new = seen.where(~window_closed(F.col(END), F.col("max_before") - job.delay_ms)).select(*job.columns, END)
        kept = carried["rows"].where(~F.col("closed")).drop("closed").unionByName(new)
        return {"rows": kept.withColumn("closed", window_closed(F.col(END), F.lit(after).cast("bigint") - job.delay_ms)),
                "clock": clock_table(batch, after)}

    return start_carrying(rows, step, job.publish(True), job.schemas(), {"windows": sink}, checkpoint, available_now)


def finish_window_function(spark: SparkSession, job: CallerWindows, sink: str, checkpoint: str) -> None:
    """Run the function on the windows still open at the end of a feed."""
    finish(spark, job.publish(False), job.schemas(), {"windows": sink}, checkpoint)
