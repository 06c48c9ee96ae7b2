"""Running a caller's own Python logic over tables: maps, reduces, window functions,
keyed processes with state and timers, and two-input co-processes.

These are the slow path (rows cross into Python through Arrow batches) and exist for
logic that column expressions cannot state.  The native operators of this package do
not use them.  Every function here keeps Spark in charge of partitioning: per-key
logic runs after a shuffle by key and a sort within partitions, and streams through
its rows holding only per-key state, never a whole group in memory.  Where one key may
hold a large part of a table, its rows are sorted in parts by many tasks and reach the
task that owns the key in compressed blocks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.functions.time import window_end
from eventflow.operators import ordered


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to Arrow batches of rows; ``schema`` declares the result type."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Zero or more output rows per input row, from a per-row generator ``fn``."""
    columns = StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [r for row in pdf.to_dict("records") for r in fn(row)]
            yield pd.DataFrame(out, columns=columns)
    return df.mapInPandas(run, schema)


def _sorted_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with a leading ``_owner`` as one compressed block per owner and batch, numbered in order."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        owners = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
        rows = batch.select(batch.schema.names[1:])
        blocks = []
        for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(rows.slice(start, end - start))
            blocks.append(sink.getvalue().to_pybytes())
        numbers = pa.array(range(number, number + len(blocks)), pa.int64())
        number += len(blocks)
        yield pa.record_batch([pa.array(owners[cuts[:-1]]), numbers, pa.array(blocks, pa.binary())], ["owner", "block", "rows"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            yield from pa.ipc.open_stream(block.as_buffer())


def _streamed_by_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """All rows of a key in one partition and in ``order``, however many they are.

    A large frame is sorted in ranges of about ``ordered.ROWS_PER_TASK`` rows, which cut a frequent key
    into parts.  The task that owns the key then only puts compressed blocks of sorted rows in
    their order, which takes a fraction of the memory that sorting the rows does.
    """
    rows = df.count()
    if rows <= ordered.ROWS_PER_TASK:
        return _sorted_by_key(df, [key], order)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ordered.ROWS_PER_TASK))
    owned = df.select(F.pmod(F.hash(key), F.lit(tasks)).alias("_owner"), "*")
    blocks = (owned.repartitionByRange(tasks, "_owner", key, *order).sortWithinPartitions("_owner", key, *order)
              .mapInArrow(_packed, "owner int, block long, rows binary"))
    return (blocks.repartition(tasks, "owner").sortWithinPartitions("owner", "block")
            .select("rows").mapInArrow(_unpacked, df.schema))


def _frame(outs: list) -> pd.DataFrame:
    if isinstance(outs[0], dict):
        return pd.DataFrame(outs)
    return pd.concat(outs, ignore_index=True)


def grouped_stream(df: DataFrame, keys: list[str], order: list[str],
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on each group of ``keys`` (non-null) with its rows sorted by ``order``.

    ``fn`` returns a DataFrame, or a dict for a single output row.

    Groups arrive sorted and contiguous in each partition, so the Arrow batches are
    cut at group boundaries in Python: one worker call serves many small groups, and a
    group that spans batches is carried into the next one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = pdf[keys].iloc[-1]
            in_last = (pdf[keys] == last).all(axis=1)
            complete, carry = pdf[~in_last], pdf[in_last]
            outs = [fn(g) for _, g in complete.groupby(keys, sort=False)]
            if outs:
                yield _frame(outs)
        if carry is not None and len(carry):
            yield _frame([fn(carry)])
    return _sorted_by_key(df, keys, order).mapInPandas(run, schema)


def running_reduce(df: DataFrame, key: str, order: str, value: str,
                   fn: Callable[[Any, Any], Any], out_type: str) -> DataFrame:
    """Per key in ``order``, fold ``value`` with ``fn`` and emit every intermediate result.

    Returns (key, order, ``value``) with the reduced value so far.
    """
    schema = f"{key} {dict(df.dtypes)[key]}, {order} {dict(df.dtypes)[order]}, {value} {out_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = object(), None
        for pdf in batches:
            outs = []
            for k, o, v in zip(pdf[key], pdf[order], pdf[value]):
                if k != current:
                    current, acc = k, v
                else:
                    acc = fn(acc, v)
                outs.append(acc)
            yield pd.DataFrame({key: pdf[key], order: pdf[order], value: outs})
    return _streamed_by_key(df.select(key, order, value), key, [order]).mapInPandas(run, schema)


def window_aggregate(df: DataFrame, key: str, ts: str, size_ms: int, value: str,
                     zero: Callable[[], Any], add: Callable[[Any, Any], Any],
                     merge: Callable[[Any, Any], Any] | None,
                     result: Callable[[Any], Any], out_type: str,
                     order: str = "seq") -> DataFrame:
    """A caller's incremental aggregate per key and tumbling window.

    With ``merge``, every task folds its own rows into partial accumulators first
    (``zero``/``add``), and only those partials are shuffled and merged: a hot key
    costs one partial per task and window.  Without ``merge`` (a fold), the window's
    rows are folded in ``order`` after the shuffle.  Returns (key, window_end_ms,
    result).
    """
    rows = df.select(key, order, value, window_end(F.col(ts), size_ms).alias("window_end_ms"))
    key_type = dict(df.dtypes)[key]
    out_schema = f"{key} {key_type}, window_end_ms bigint, result {out_type}"
    if merge is None:
        def fold(pdf: pd.DataFrame) -> pd.DataFrame:
            acc = zero()
            for v in pdf[value]:
                acc = add(acc, v)
            return {key: pdf[key].iloc[0], "window_end_ms": pdf["window_end_ms"].iloc[0],
                    "result": result(acc)}
        return grouped_stream(rows, [key, "window_end_ms"], [order], fold, out_schema)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, w, v in zip(pdf[key], pdf["window_end_ms"], pdf[value]):
                slot = (k, int(w))
                accs[slot] = add(accs[slot] if slot in accs else zero(), v)
        if accs:
            yield pd.DataFrame({key: [s[0] for s in accs], "window_end_ms": [s[1] for s in accs],
                                "acc": [pickle.dumps(a) for a in accs.values()]})

    partials = rows.mapInPandas(partial, f"{key} {key_type}, window_end_ms bigint, acc binary")

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        accs = [pickle.loads(a) for a in pdf["acc"]]
        total = accs[0]
        for a in accs[1:]:
            total = merge(total, a)
        return {key: pdf[key].iloc[0], "window_end_ms": pdf["window_end_ms"].iloc[0],
                "result": result(total)}
    return grouped_stream(partials, [key, "window_end_ms"], [], combine, out_schema)


def window_apply(df: DataFrame, key: str, ts: str, size_ms: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` once on all rows of each key and tumbling window (``window_end_ms`` added).

    The rows of one window are in memory together when ``fn`` runs; a window is
    bounded by its length, and small windows share one worker call.
    """
    rows = df.withColumn("window_end_ms", window_end(F.col(ts), size_ms)).where(F.col(key).isNotNull())
    return grouped_stream(rows, [key, "window_end_ms"], [], fn, schema)


class KeyedProcessor:
    """Per-key logic with state and timers, run in arrival order.

    Subclasses override :meth:`initial_state`, :meth:`process` and :meth:`on_timer`.
    Both yield output rows as dicts.  ``timers`` is the key's set of pending timer
    times; add or discard entries to register or cancel timers.  A timer due at ``t``
    fires before any row of the key whose time is ``t`` or later, and at the end of
    input.
    """

    def initial_state(self) -> Any:
        return None

    def process(self, key: Any, row: dict, state: Any, timers: set) -> tuple[Any, Iterable[dict]]:
        raise NotImplementedError

    def on_timer(self, key: Any, when: int, state: Any, timers: set) -> tuple[Any, Iterable[dict]]:
        return state, ()


def run_keyed(processor: KeyedProcessor, key: Any, rows: Iterable[dict], state: Any,
              timers: set, time_col: str | None, final: bool) -> tuple[Any, list[dict]]:
    """Drive ``processor`` over one key's rows (already in order); returns state and output."""
    out: list[dict] = []
    for row in rows:
        if time_col is not None:
            now = row[time_col]
            while timers and min(timers) <= now:
                t = min(timers)
                timers.discard(t)
                state, emitted = processor.on_timer(key, t, state, timers)
                out.extend(emitted)
        state, emitted = processor.process(key, row, state, timers)
        out.extend(emitted)
    while final and timers:
        t = min(timers)
        timers.discard(t)
        state, emitted = processor.on_timer(key, t, state, timers)
        out.extend(emitted)
    return state, out


def keyed_process(df: DataFrame, key: str, order: str | list[str], processor: KeyedProcessor,
                  schema: str, time_col: str | None = None) -> DataFrame:
    """Run ``processor`` per key over a recorded table, in ``order``, timers on ``time_col``.

    Rows are handed to the processor in chunks, so memory holds one chunk and the
    key's state, not the key's rows.
    """
    columns = StructType.fromDDL(schema).fieldNames()
    order = [order] if isinstance(order, str) else list(order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, timers, buffer = object(), None, set(), []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = row[key]
                if k != current:
                    if buffer or timers:
                        _, out = run_keyed(processor, current, buffer, state, timers, time_col, True)
                        if out:
                            yield pd.DataFrame(out, columns=columns)
                    current, state, timers, buffer = k, processor.initial_state(), set(), []
                buffer.append(row)
                if len(buffer) >= 1024:
                    state, out = run_keyed(processor, current, buffer, state, timers, time_col, False)
                    buffer = []
                    if out:
                        yield pd.DataFrame(out, columns=columns)
        if buffer or timers:
            _, out = run_keyed(processor, current, buffer, state, timers, time_col, True)
            if out:
                yield pd.DataFrame(out, columns=columns)

    return _streamed_by_key(df.where(F.col(key).isNotNull()), key, order).mapInPandas(run, schema)


def co_process(left: DataFrame, right: DataFrame, key: str, order: list[str],
               processor: KeyedProcessor, schema: str, time_col: str | None = None,
               tag: str = "input") -> DataFrame:
    """Two keyed inputs sharing per-key state: a tagged union run through one processor.

    Rows carry ``tag`` = 0 for the left input and 1 for the right; ``order`` decides
    the interleaving (for example ``["arrival_ms", "input", "seq"]``).
    """
    union = left.withColumn(tag, F.lit(0)).unionByName(right.withColumn(tag, F.lit(1)),
                                                      allowMissingColumns=True)
    return keyed_process(union, key, order, processor, schema, time_col)
