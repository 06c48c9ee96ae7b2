"""Tables that a stream keeps current by key.

Each micro-batch writes only what its own rows add: one partial result per key, in a folder named
by batch id.  Partial results merge by sums, minima or maxima, so readers put them together and
the order of batches does not matter; a replayed batch overwrites its own folder.  From time to
time a batch also writes the whole table as merged so far, and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGES = {"sum": F.sum, "min": F.min, "max": F.max}
BATCHES_PER_SNAPSHOT = 100


class MergedTable(NamedTuple):
    """Keys, the way each other column merges (``sum``, ``min`` or ``max``), and the schema of both."""

    keys: tuple[str, ...]
    merges: dict[str, str]
    schema: str

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[MERGES[how](name).alias(name) for name, how in self.merges.items()])


def _folder(path: str, kind: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/kind={kind}/batch={batch_id}"


def _merged(spark: SparkSession, table: MergedTable, path: str, last: int | None = None) -> DataFrame:
    """All changes up to batch ``last``, from the newest snapshot that an earlier batch finished."""
    rows = spark.read.schema(f"{table.schema}, kind string, batch bigint").parquet(path)
    if last is None:
        last = rows.where("kind = 'changes'").agg(F.max("batch")).first()[0]
    # A snapshot is complete once a later batch has begun.
    whole = rows.where((F.col("kind") == "whole") & (F.col("batch") < last)).agg(F.max("batch")).first()[0]
    start = -1 if whole is None else whole
    wanted = ((F.col("kind") == "whole") & (F.col("batch") == start)) | (
        (F.col("kind") == "changes") & (F.col("batch") > start) & (F.col("batch") <= last))
    return table.merge(rows.where(wanted))


def start_merging(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], table: MergedTable, path: str, checkpoint: str,
                  available_now: bool = True, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> StreamingQuery:
    """Add ``partial`` of every micro-batch to the table at ``path``; read it with :func:`current_rows`."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(partial(batch)).write.mode("overwrite").parquet(_folder(path, "changes", batch_id))
        if (batch_id + 1) % batches_per_snapshot == 0:
            _merged(batch.sparkSession, table, path, batch_id).write.mode("overwrite").parquet(_folder(path, "whole", batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def current_rows(spark: SparkSession, table: MergedTable, path: str) -> DataFrame:
    """One row per key with everything the stream has added so far."""
    return _merged(spark, table, path)
