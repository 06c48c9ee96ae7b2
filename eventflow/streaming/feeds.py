"""Two feeds joined by arrival time on a stream: readings and the rows that control them.

The feeds' files reach Spark at their own pace.  A reading waits until the control feed has passed
its arrival time; only then is the control state at that time known.  Released readings go through
the operator of the recorded job, with the control rows that still matter.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.temporal import LONGEST, fire_alerts, gate_readings, normalized_level
from eventflow.streaming.carried import Tables, finish, start_carrying
from eventflow.streaming.windows import CLOCK_SCHEMA, clock_after, clock_table, largest_event_time

READING_SCHEMA = "seq bigint, arrival_ms bigint, id string, ts_ms bigint, temperature double"


class ControlledFeed(NamedTuple):
    """A recorded operator on two feeds, and which control rows before a time still matter at it."""

    control_schema: str
    result_schema: str
    join: Callable[[DataFrame, DataFrame], DataFrame]
    needed: Callable[[DataFrame, Column], DataFrame]

    def schemas(self) -> dict[str, str]:
        return {"waiting": READING_SCHEMA, "control": self.control_schema, "results": self.result_schema, "clock": CLOCK_SCHEMA,
                "reading_clock": CLOCK_SCHEMA}


def _latest_level(smoke: DataFrame, now: Column) -> DataFrame:
    """The last level before ``now`` and all rows from then on."""
    past = smoke.where((F.col("arrival_ms") < now) & normalized_level(F.col("level")).isNotNull())
    last = past.agg(F.max(F.struct("arrival_ms", "seq", "level")).alias("last")).where("last is not null")
    return smoke.where(F.col("arrival_ms") >= now).select("seq", "arrival_ms", "level").unionByName(
        last.select("last.seq", "last.arrival_ms", "last.level"))


def _open_switches(switches: DataFrame, now: Column) -> DataFrame:
    """Switches that hold their gate open at ``now`` or arrive later."""
    close = F.coalesce(F.try_add(F.col("arrival_ms"), F.col("duration_ms")), F.lit(LONGEST))
    return switches.where(F.col("id").isNotNull() & (F.col("duration_ms") > 0) & (close > now))


def fire_alert_feed(above: float = 100.0) -> ControlledFeed:
    return ControlledFeed("seq bigint, arrival_ms bigint, level string", f"{READING_SCHEMA}, message string",
                          lambda readings, smoke: fire_alerts(readings, smoke, above), _latest_level)


def switch_gate_feed() -> ControlledFeed:
    return ControlledFeed("seq bigint, arrival_ms bigint, id string, duration_ms bigint", READING_SCHEMA, gate_readings, _open_switches)


def start_controlled(readings: DataFrame, control: DataFrame, feed: ControlledFeed, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append the operator's results to ``sink``, each once the control feed has passed the reading."""
    names = [field.split()[0] for field in feed.control_schema.split(", ")]
    both = readings.select(F.struct(*[field.split()[0] for field in READING_SCHEMA.split(", ")]).alias("reading")).unionByName(
        control.select(F.struct(*names).alias("control")), allowMissingColumns=True)

    def step(rows: DataFrame, carried: Tables) -> Tables:
        new_control = rows.where("control is not null").select("control.*")
        after = clock_after(new_control, "arrival_ms", largest_event_time(carried["clock"]))
        now = F.coalesce(F.lit(after).cast("bigint"), F.lit(-LONGEST))
        known = carried["control"].unionByName(new_control)
        new_readings = rows.where("reading is not null").select("reading.*")
        waiting = carried["waiting"].unionByName(new_readings)
        # The control feed may be ahead: readings still to come can be as old as the last one seen.
        latest = clock_after(new_readings, "arrival_ms", largest_event_time(carried["reading_clock"]))
        needed_from = F.least(now, F.lit(-LONGEST if latest is None else latest))
        return {"results": feed.join(waiting.where(F.col("arrival_ms") < now), known),
                "waiting": waiting.where(F.col("arrival_ms") >= now), "control": feed.needed(known, needed_from),
                "clock": clock_table(rows, after), "reading_clock": clock_table(rows, latest)}

    return start_carrying(both, step, lambda tables: {"results": tables["results"]}, feed.schemas(), {"results": sink}, checkpoint,
                          available_now)


def finish_controlled(spark: SparkSession, feed: ControlledFeed, sink: str, checkpoint: str) -> None:
    """Settle the readings that still wait when the control feed has ended."""
    finish(spark, lambda tables: {"results": feed.join(tables["waiting"], tables["control"])}, feed.schemas(), {"results": sink}, checkpoint)
