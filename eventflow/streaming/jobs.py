"""Structured Streaming forms of the jobs.

Building blocks:

* :func:`keyed_process` -- a :class:`~eventflow.operators.udf.KeyedProcessor` run with
  ``applyInPandasWithState``; its state and pending timers are checkpointed, so a
  restarted query continues where it stopped.  Timers fire when a later row of the key
  arrives (the input is a recorded feed, not a clock).
* :func:`write_tagged` -- one query, several tables: each micro-batch's rows go to the
  table of their tag, in a folder named by batch id, so a replayed batch overwrites
  itself instead of duplicating rows.

Each ``start_*`` function starts a query writing to a sink with a checkpoint folder
and returns the :class:`~pyspark.sql.streaming.StreamingQuery`.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from eventflow.operators.udf import KeyedProcessor, run_keyed

STATE_SCHEMA = "blob binary"


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")


def start_to_table(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink commits exactly once per batch."""
    w = _writer(df, checkpoint, available_now).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(sink)


def write_tagged(df: DataFrame, tag: str, sinks: dict[str, str], checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Write each tag's rows of every micro-batch to its own table, idempotently."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for value, path in sinks.items():
            batch.where(F.col(tag) == value).drop(tag).write.mode("overwrite") \
                .parquet(f"{path}/batch={batch_id}")
        batch.unpersist()
    return _writer(df, checkpoint, available_now).foreachBatch(each_batch).start()


def keyed_process(stream: DataFrame, key: str | Column, order: list[str], processor: KeyedProcessor,
                  schema: str, time_col: str | None = None) -> DataFrame:
    """Run a keyed processor over a stream with checkpointed per-key state and timers.

    Within a micro-batch a key's rows are sorted by ``order``; across micro-batches the
    batch order is the arrival order.
    """
    columns = StructType.fromDDL(schema).fieldNames()

    def step(k: tuple, pdfs, state: GroupState):
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="stable")
        if state.exists:
            current, timers = pickle.loads(state.get[0])
        else:
            current, timers = processor.initial_state(), set()
        rows = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
        current, out = run_keyed(processor, k[0], rows, current, timers, time_col, final=False)
        state.update((pickle.dumps((current, timers)),))
        if out:
            yield pd.DataFrame(out, columns=columns)

    return stream.groupBy(key).applyInPandasWithState(
        step, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def late_reading_split(stream: DataFrame, delay_ms: int = 5000, key: str = "id") -> DataFrame:
    """Each reading with Spark's current watermark and whether its event time is behind it.

    Uses ``applyInPandasWithState`` without timeouts, the one stateful form that passes
    every row (late ones included) to the function along with the watermark.
    """
    rows = stream.withColumn("_event_time", F.timestamp_millis(F.col("ts_ms"))) \
        .withWatermark("_event_time", f"{delay_ms} milliseconds")
    schema = "seq bigint, id string, ts_ms bigint, temperature double, wm_ms bigint, is_late boolean"

    def step(k: tuple, pdfs, state: GroupState):
        wm = state.getCurrentWatermarkMs()
        for pdf in pdfs:
            spark_wm = None if wm <= 0 else wm
            yield pd.DataFrame({
                "seq": pdf["seq"], "id": pdf["id"], "ts_ms": pdf["ts_ms"],
                "temperature": pdf["temperature"],
                "wm_ms": pd.Series([spark_wm] * len(pdf), dtype="object"),
                "is_late": (pdf["ts_ms"] < wm) if spark_wm is not None else False})

    return rows.groupBy(key).applyInPandasWithState(
        step, schema, "unused int", "append", GroupStateTimeout.NoTimeout)


def land_batches(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges broker messages into ``target`` once each.

    The landed table is partitioned by broker partition; each batch is anti-joined only
    against the partitions and offset range it touches (partition pruning plus Parquet
    min/max statistics), then appended.  The batch's offsets are recorded beside the
    data under ``_offsets``; replaying a batch overwrites the same record.
    """
    from eventflow.operators.telemetry import MESSAGE_KEY

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        msgs = batch.dropDuplicates(list(MESSAGE_KEY)).persist()
        bounds = msgs.groupBy("kafka_partition").agg(
            F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"),
            F.count(F.lit(1)).alias("messages")).collect()
        if not bounds:
            msgs.unpersist()
            return
        fresh = msgs
        try:
            landed = spark.read.parquet(target).select(*MESSAGE_KEY)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            landed = None
        if landed is not None:
            touched = None
            for b in bounds:
                cond = (F.col("kafka_partition") == b["kafka_partition"]) & \
                    F.col("kafka_offset").between(b["lo"], b["hi"])
                touched = cond if touched is None else touched | cond
            fresh = msgs.join(landed.where(touched), list(MESSAGE_KEY), "left_anti")
        fresh.write.mode("append").partitionBy("kafka_partition").parquet(target)
        spark.createDataFrame([(batch_id, b["kafka_partition"], b["lo"], b["hi"], b["messages"])
                               for b in bounds],
                              "batch_id long, kafka_partition int, lo long, hi long, messages long") \
            .write.mode("overwrite").parquet(f"{target}/_offsets/batch={batch_id}")
        msgs.unpersist()

    return each_batch


def start_landing(stream: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "kafka_key", "value"]
    return _writer(stream.select(*cols), checkpoint, available_now) \
        .foreachBatch(land_batches(target)).start()
