"""The recorded event tables: declared schemas, batch reads and file-stream reads.

A base folder holds one Parquet table per stream, ``<base>/<name>.parquet`` (a file
or a folder of part files).  Streaming reads declare the schema up front, as
Structured Streaming requires, and bound the files taken per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw streams.  Times are epoch milliseconds unless typed
# timestamp; ``seq`` rises with arrival and is unique per table.
SCHEMAS = {
    "sensor_readings": "seq bigint, arrival_ms bigint, id string, ts_ms bigint, temperature double",
    "smoke_levels": "seq bigint, arrival_ms bigint, level string",
    "filter_switches": "seq bigint, arrival_ms bigint, id string, duration_ms bigint",
    "text_lines": "seq bigint, arrival_ms bigint, file_name string, value string",
    "event_lines": "seq bigint, arrival_ms bigint, value string",
    "fault_records": ("kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                      "kafka_key string, value string"),
    "page_edits": "seq bigint, arrival_ms bigint, user string, title string, byte_diff int",
    "keyed_values": "seq bigint, key bigint, value bigint, other int",
    "tag_lists": "seq bigint, key string, items array<string>",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one recorded table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name)) \
        if name in SCHEMAS else spark.read.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int = 1, file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``folder``.

    The schema is declared, never inferred, and each micro-batch takes at most
    ``max_files_per_trigger`` new files.  ``file_glob`` picks the table's files when
    the folder holds other tables too (for example ``"sensor_readings.parquet"``).
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
