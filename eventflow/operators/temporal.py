"""Control-stream joins and processing-time alerts.

* :func:`level_intervals` and :func:`fire_alerts` -- a broadcast control stream (smoke
  level) joined as of arrival time to every reading.
* :func:`merged_open_intervals` and :func:`gate_readings` -- a keyed control stream
  (filter switches) that lets a sensor's readings through for a while.
* :func:`rising_alerts` -- a per-sensor timer that fires when a rise is not followed
  by a fall within the hold time.

Control rows and readings are ordered together by arrival, control rows first on equal
times, and a running aggregate carries the latest control state to each reading.  The work
grows with the rows alone, however many openings there are and however long they last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordered import (BUCKET, add_order_buckets, neighbour_values, next_value,
                                         previous_value, running_aggregate)

# The end of openings that outlast 64-bit times.
LONGEST = (1 << 63) - 1
FIRE_MESSAGE = "Risk of fire!"


def _with_control(readings: DataFrame, control: DataFrame, state: str, arrival: str, keys: list[str]) -> DataFrame:
    """Readings with the greatest ``state`` of the control rows that arrived no later than they did."""
    feed = readings.withColumn("_reading", F.lit(1)).unionByName(
        control.select(*keys, arrival, state).withColumn("_reading", F.lit(0)), allowMissingColumns=True)
    bucketed, k = add_order_buckets(feed, arrival, keys=keys)
    carried = running_aggregate(bucketed, [arrival, "_reading"], state, "max", "_carried", keys=keys, n_buckets=k)
    return carried.where("_reading = 1").select(*readings.columns, F.col("_carried").alias(state))


def normalized_level(level: Column) -> Column:
    """``High`` or ``Low`` for a level that is one of them after trimming and case-folding."""
    folded = F.lower(F.trim(level))
    return F.when(folded == "high", F.lit("High")).when(folded == "low", F.lit("Low"))


def level_intervals(smoke: DataFrame, level: str = "level", arrival: str = "arrival_ms",
                    order: str = "seq") -> DataFrame:
    """Runs of constant level of a shared control stream, by arrival time.

    Rows whose level is not high or low (after trimming and case-folding) change
    nothing.  One row per maximal run: level, start_ms (arrival of its first row),
    end_ms (arrival of the next row with the other level; null for the last run).
    """
    counted = smoke.select(order, arrival, normalized_level(F.col(level)).alias("level")) \
        .where(F.col("level").isNotNull())
    bucketed, k = add_order_buckets(counted, arrival)
    with_prev = previous_value(bucketed, [arrival, order], "level", "prev_level", n_buckets=k)
    starts = with_prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    starts = starts.select(order, arrival, "level", BUCKET)
    ends = next_value(starts, [arrival, order], arrival, "end_ms", n_buckets=k)
    return ends.select("level", F.col(arrival).alias("start_ms"), "end_ms")


def readings_at_level(readings: DataFrame, smoke: DataFrame, level: str = "High",
                      arrival: str = "arrival_ms", order: str = "seq") -> DataFrame:
    """Readings that arrive while the shared control level is ``level``.

    The level starts Low and holds until replaced; on equal arrival times the control
    row applies first.
    """
    levels = smoke.select(arrival, F.struct(F.col(arrival).alias("at"), F.col(order).alias("order"),
                                            normalized_level(F.col("level")).alias("level")).alias("_latest")) \
        .where(F.col("_latest.level").isNotNull())
    current = F.coalesce(F.col("_latest.level"), F.lit("Low"))
    return _with_control(readings, levels, "_latest", arrival, []).where(current == level).drop("_latest")


def fire_alerts(readings: DataFrame, smoke: DataFrame, above: float = 100.0,
                value: str = "temperature", arrival: str = "arrival_ms") -> DataFrame:
    """Readings above ``above`` that arrive while the latest smoke level is High.

    The level starts Low and holds until replaced; on equal arrival times the control
    row applies first.  Returns the readings plus ``message``.
    """
    hot = readings.where(F.col(value) > F.lit(above))
    return readings_at_level(hot, smoke, "High", arrival).withColumn("message", F.lit(FIRE_MESSAGE))


def merged_open_intervals(switches: DataFrame, key: str = "id", duration: str = "duration_ms",
                          arrival: str = "arrival_ms", order: str = "seq") -> DataFrame:
    """Per key, the union of the switches' openings ``[arrival, arrival + duration)``.

    Openings that overlap or touch merge.  A row of the result: key, open_ms, close_ms
    (exclusive), switches merged.  Running maxima per key use the bucketed scheme, so a
    key holding most switches is still split across tasks.
    """
    opens = switches.where(F.col(key).isNotNull() & (F.col(duration) > 0)).select(
        key, order, F.col(arrival).alias("open_ms"),
        F.coalesce(F.try_add(F.col(arrival), F.col(duration)), F.lit(LONGEST)).alias("close_ms"))
    bucketed, k = add_order_buckets(opens, "open_ms", keys=[key])
    reach = running_aggregate(bucketed, ["open_ms", order], "close_ms", "max", "reach_before",
                              keys=[key], inclusive=False)
    reach = reach.withColumn(
        "island_start", F.when(F.col("reach_before").isNull()
                               | (F.col("open_ms") > F.col("reach_before")), F.col("open_ms")))
    island = running_aggregate(reach, ["open_ms", order], "island_start", "max", "island",
                               keys=[key], inclusive=True)
    return island.groupBy(key, "island").agg(
        F.min("open_ms").alias("open_ms"), F.max("close_ms").alias("close_ms"),
        F.count(F.lit(1)).alias("switches")).drop("island")


def gate_readings(readings: DataFrame, switches: DataFrame, key: str = "id", duration: str = "duration_ms",
                  arrival: str = "arrival_ms") -> DataFrame:
    """Readings that arrive while a switch for their key holds the gate open.

    A switch arriving at ``a`` opens ``[a, a + duration)``; overlapping switches never
    shorten an opening and do not add up, so the gate is open until the latest end of any
    switch so far.  A reading passes once, however many switches cover it.
    """
    close = F.coalesce(F.try_add(F.col(arrival), F.col(duration)), F.lit(LONGEST))
    openings = switches.where(F.col(key).isNotNull() & (F.col(duration) > 0)).select(key, arrival, close.alias("_close"))
    return _with_control(readings, openings, "_close", arrival, [key]).where(F.col("_close") > F.col(arrival)).drop("_close")


def rising_alerts(readings: DataFrame, key: str = "id", value: str = "temperature",
                  arrival: str = "arrival_ms", order: str = "seq", hold_ms: int = 1000,
                  zero_is_unset: bool = True) -> DataFrame:
    """Alert when a key's value rose and no fall arrived within ``hold_ms``.

    Per key in ``order``, with ``prev`` the key's previous value: no ``prev`` (or, with
    ``zero_is_unset``, ``prev == 0.0``) does nothing; a fall cancels a pending timer; a
    rise sets one at ``arrival + hold_ms`` unless one is pending; an equal value does
    nothing.  A timer fires at its time, before any of the key's rows arriving at or
    after it, and at the end of input.  Returns (key, alert_ms).

    The state machine only needs rises and falls, and its state is known to be idle
    right after a fall and at a rise that comes ``hold_ms`` or more after the previous
    rise.  Those rows cut each key's events into independent segments; only within a
    segment is the greedy timer chain sequential.  Segments are processed by a sorted
    ``mapInPandas`` that streams rows with constant state per key, so a hot key is
    spread over many segments and tasks.
    """
    rows = readings.select(key, order, arrival, value)
    bucketed, k = add_order_buckets(rows, order, keys=[key])
    rows = previous_value(bucketed, [order], value, "prev", keys=[key], n_buckets=k)
    active = F.col("prev").isNotNull()
    if zero_is_unset:
        active = active & (F.col("prev") != F.lit(0.0))
    rows = rows.withColumn(
        "rise", F.when(active & (F.col(value) > F.col("prev")), F.lit(True))
                 .when(active & (F.col(value) < F.col("prev")), F.lit(False)))
    events = rows.where(F.col("rise").isNotNull()).select(key, order, arrival, "rise", BUCKET)
    ev_info = F.struct(F.col("rise").alias("rise"), F.col(arrival).alias("at"))
    events = neighbour_values(events, [order], ev_info, "prev_ev", "next_ev", keys=[key], n_buckets=k)
    boundary = (~F.col("rise") | F.col("prev_ev").isNull()
                | (F.col("prev_ev.rise") & (F.col(arrival) - F.col("prev_ev.at") >= hold_ms)))
    events = events.withColumn("boundary", F.when(boundary, 1).otherwise(0))
    events = running_aggregate(events, [order], "boundary", "sum", "segment", keys=[key])
    events = events.select(
        key, "segment", order, arrival, "rise",
        F.col("next_ev.rise").alias("next_rise"), F.col("next_ev.at").alias("next_at"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_keys, out_times = [], []
        current, timer, last_next = None, None, (None, None)

        def close_segment():
            if timer is not None:
                next_rise, next_at = last_next
                cancelled = next_rise is False and next_at is not None and next_at < timer
                if not cancelled:
                    out_keys.append(current[0])
                    out_times.append(timer)

        for pdf in batches:
            for k_, seg, at, rise, n_rise, n_at in zip(
                    pdf[key], pdf["segment"], pdf[arrival], pdf["rise"],
                    pdf["next_rise"], pdf["next_at"]):
                if current != (k_, seg):
                    if current is not None:
                        close_segment()
                    current, timer = (k_, seg), None
                if not rise:
                    timer = None
                else:
                    if timer is not None and at >= timer:
                        out_keys.append(k_)
                        out_times.append(timer)
                        timer = None
                    if timer is None:
                        timer = int(at) + hold_ms
                last_next = (None if pd.isna(n_rise) else bool(n_rise),
                             None if pd.isna(n_at) else int(n_at))
            if len(out_keys) >= 10_000:
                yield pd.DataFrame({key: out_keys, "alert_ms": out_times})
                out_keys, out_times = [], []
        if current is not None:
            close_segment()
        if out_keys:
            yield pd.DataFrame({key: out_keys, "alert_ms": out_times})

    schema = f"{key} string, alert_ms bigint"
    return (events.repartition(max(1, k // 2), key, "segment")
            .sortWithinPartitions(key, "segment", order)
            .mapInPandas(chain, schema))


def rising_message(key_col: Column) -> Column:
    """The alert text for a sensor."""
    return F.concat(F.lit("Temperature of sensor '"), key_col,
                    F.lit("' monotonically increased for 1 second."))
