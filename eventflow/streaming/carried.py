"""Micro-batches that carry small tables from one to the next.

Each micro-batch runs the operators of the recorded jobs on its rows and on what earlier batches
left behind: open windows, the largest event time, rows that wait.  These tables live in the
query's checkpoint folder in two slots used in turn, so a replayed batch finds what its
predecessor left.  Results go to a folder named by batch id, which a replay overwrites.
Spark's own event-time state would drop late rows by batch; here every row meets the watermark it
would meet alone, so results don't depend on how the input is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Tables = dict[str, DataFrame]
# From the rows of a batch and the tables left by the last one to the tables it leaves.
Step = Callable[[DataFrame, Tables], Tables]
# From the tables a batch left to the rows for each output.
Publish = Callable[[Tables], Tables]

BATCH_SCHEMA = "batch_id bigint"


def _slot(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint.rstrip('/')}/carried/slot={batch_id % 2}"


def _read(spark: SparkSession, folder: str, schemas: dict[str, str]) -> Tables:
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()}


def carried_tables(spark: SparkSession, checkpoint: str, schemas: dict[str, str], batch_id: int) -> Tables:
    """The tables that batch ``batch_id`` left; empty ones before the first batch."""
    if batch_id < 0:
        return {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    return _read(spark, _slot(checkpoint, batch_id), schemas)


def start_carrying(stream: DataFrame, step: Step, publish: Publish, schemas: dict[str, str], sinks: dict[str, str],
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``step`` on every micro-batch and append what ``publish`` makes of its tables to ``sinks``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        folder = _slot(checkpoint, batch_id)
        left = step(rows, carried_tables(spark, checkpoint, schemas, batch_id - 1))
        for name, table in left.items():
            table.write.mode("overwrite").parquet(f"{folder}/{name}")
        spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").parquet(f"{folder}/batch")
        _append(publish(_read(spark, folder, schemas)), sinks, batch_id)
        rows.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def _append(outputs: Tables, sinks: dict[str, str], batch_id: int) -> None:
    for name, rows in outputs.items():
        rows.write.mode("overwrite").parquet(f"{sinks[name]}/batch={batch_id}")


def finish(spark: SparkSession, publish: Publish, schemas: dict[str, str], sinks: dict[str, str], checkpoint: str) -> None:
    """Publish what still waits once the feed has ended and its query has stopped.

    The rows take the place of the next batch: should the feed go on after all, that batch
    replaces them, and nothing appears twice.
    """
    slots = f"{checkpoint.rstrip('/')}/carried/slot=*/batch"
    last = spark.read.schema(BATCH_SCHEMA).parquet(slots).agg(F.max("batch_id")).first()[0]
    _append(publish(carried_tables(spark, checkpoint, schemas, last)), sinks, last + 1)
