"""Text files in and out: lines of one or more files, and ``(word,count)`` output lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files, as a bag union (repeated lines kept).

    Adds ``file_name``, ``pos`` (the line's byte offset order within the read) and a
    ``seq`` that is unique across all inputs.  Line order does not matter to the bag
    results built on top, so ``seq`` only needs to be unique.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = [spark.read.text(p).withColumn("file_name", F.input_file_name()) for p in paths]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.withColumn("seq", F.monotonically_increasing_id())


def render_pair(word: Column, count: Column) -> Column:
    """A tuple written as text: ``(word,3)``."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


def write_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the single string column of ``df`` as text lines, replacing ``path``.

    Output is written by every task in parallel; ``single_file`` gathers it into one
    file and is meant for small results only.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").text(path)


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                     **options: str) -> DataFrame:
    """Stream the lines of text files as they appear in ``folder``.

    The replacement for a raw socket source: files are durable and replayable, so a
    restarted query resumes from its checkpoint without losing or repeating lines.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.text(folder).withColumn("file_name", F.input_file_name())
