"""Per-key state machines shared by the recorded (batch) and streaming forms.

Each is a :class:`eventflow.operators.udf.KeyedProcessor`: it sees one key's rows in
arrival order, keeps a small state, and may register timers.  The batch forms of the
jobs use native window operators instead; these processors carry the same rules into
Structured Streaming, where state must survive micro-batches and restarts.
"""

from __future__ import annotations

import math
from typing import Any

from eventflow.operators.udf import KeyedProcessor

def _missing(v: Any) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


class RunningSum(KeyedProcessor):
    """Running sum of ``value``; ``other`` keeps the key's first row's value."""

    def initial_state(self):
        return None

    def process(self, key, row, state, timers):
        if state is None:
            state = (0, row.get("other"))
        total = state[0] + int(row["value"])
        other = state[1]
        return (total, other), [{"seq": row["seq"], "key": key, "sum_value": total,
                                 "other": None if _missing(other) else int(other)}]


class RunningMaxRow(KeyedProcessor):
    """The whole hottest reading so far; on a tie the later reading wins."""

    def process(self, key, row, state, timers):
        if state is None or row["temperature"] >= state[0]:
            state = (row["temperature"], row["seq"], row["ts_ms"])
        return state, [{"seq": row["seq"], "id": key, "max_seq": state[1], "ts_ms": state[2],
                        "temperature": state[0]}]


class PairAverage(KeyedProcessor):
    """Integer mean of each two consecutive values; state is cleared after each pair."""

    def process(self, key, row, state, timers):
        if state is None:
            return int(row["value"]), ()
        total = state + int(row["value"])
        avg = abs(total) // 2 * (1 if total >= 0 else -1)
        return None, [{"key": key, "seq": row["seq"], "avg": avg}]


class ListConcat(KeyedProcessor):
    """Concatenation of the key's lists so far (a null list counts as empty)."""

    def initial_state(self):
        return []

    def process(self, key, row, state, timers):
        items = row["items"]
        state = state + ([] if items is None else list(items))
        return state, [{"seq": row["seq"], "key": key, "items_so_far": list(state)}]


class WordCount(KeyedProcessor):
    """Count of the word so far, one output per occurrence."""

    def initial_state(self):
        return 0

    def process(self, key, row, state, timers):
        state += 1
        return state, [{"seq": row["seq"], "pos": row["pos"], "word": key, "cnt": state}]


class SwitchGate(KeyedProcessor):
    """Readings pass while a switch holds the gate open: state = the gate's deadline."""

    def process(self, key, row, state, timers):
        deadline = state
        if row["input"] == 0:
            duration = row["duration_ms"]
            if not _missing(duration) and duration > 0:
                end = int(row["arrival_ms"]) + int(duration)
                deadline = end if deadline is None else max(deadline, end)
            return deadline, ()
        if deadline is not None and row["arrival_ms"] < deadline:
            return deadline, [{"seq": row["seq"], "id": key, "ts_ms": row["ts_ms"],
                               "temperature": row["temperature"]}]
        return deadline, ()


class RisingTemperature(KeyedProcessor):
    """A sensor rose and no fall arrived within ``hold_ms``: state = previous value."""

    def __init__(self, hold_ms: int = 1000, zero_is_unset: bool = True):
        self.hold_ms = hold_ms
        self.zero_is_unset = zero_is_unset

    def process(self, key, row, state, timers):
        prev, value = state, row["temperature"]
        if prev is not None and not (self.zero_is_unset and prev == 0.0):
            if value < prev:
                timers.clear()
            elif value > prev and not timers:
                timers.add(int(row["arrival_ms"]) + self.hold_ms)
        return value, ()

    def on_timer(self, key, when, state, timers):
        return state, [{"id": key, "alert_ms": when}]
