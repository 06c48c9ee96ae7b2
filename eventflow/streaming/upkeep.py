"""Streams that keep alerts, sessions and tables right while their feed runs.

Alerts of rising temperatures use Spark's state timers on arrival time: a timer fires as soon as
any sensor's row has moved the clock past it.  The other jobs carry small tables from batch to batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventflow.functions.readings import fahrenheit_to_celsius, valid_reading
from eventflow.functions.time import window_end
from eventflow.operators.gaps import SESSION_GAP_MS, SILENCE_MS, page_totals, session_pages, sessions, silences
from eventflow.operators.running import median_spikes
from eventflow.operators.temporal import rising_message
from eventflow.operators.text import file_words, keyword_index
from eventflow.operators.transforms import first_copies
from eventflow.operators.vehicles import latest_messages, status_rows, vehicle_messages
from eventflow.streaming.carried import Tables, finish, start_carrying
from eventflow.streaming.jobs import start_to_table
from eventflow.streaming.merged import MergedTable, current_rows, start_merging
from eventflow.streaming.windows import CLOCK_SCHEMA, clock_after, clock_table, largest_event_time

DAY_MS = 86_400_000


def _alerts(sensor: str, times: list[int]) -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series([sensor] * len(times), dtype="object"), "alert_ms": pd.Series(times, dtype="int64")})


class RisingTimer(StatefulProcessor):
    """A sensor's last temperature and the time its pending alert is due."""

    def __init__(self, hold_ms: int):
        self.hold_ms = hold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sensor = handle.getValueState("sensor", "temperature double, due_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        previous, due = self.sensor.get() if self.sensor.exists() else (None, None)
        registered, alerts = due, []
        table = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        for arrival, value in zip(table["arrival_ms"].tolist(), table["temperature"].tolist()):
            if due is not None and arrival >= due:
                alerts.append(due)
                due = None
            if previous:  # a reading of exactly 0.0 counts as no reading
                if value < previous:
                    due = None
                elif value > previous and due is None:
                    due = arrival + self.hold_ms
            previous = value
        self.sensor.update((previous, due))
        if due != registered:
            if registered is not None:
                self.handle.deleteTimer(registered)
            if due is not None:
                self.handle.registerTimer(due)
        yield _alerts(key[0], alerts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        previous, due = self.sensor.get()
        now = expiredTimerInfo.getExpiryTimeInMs()
        if due == now:
            self.sensor.update((previous, None))
            yield _alerts(key[0], [now])

    def close(self) -> None:
        pass


def start_rising_alerts(readings: DataFrame, sink: str, checkpoint: str, hold_ms: int = 1000,
                        available_now: bool = True) -> StreamingQuery:
    """Alert when a sensor's temperature rose and no fall followed within ``hold_ms``, also if it sends nothing more."""
    # Spark drops rows at or behind the watermark, so it stays a millisecond behind the last arrival.
    rows = readings.where(valid_reading()).withColumn("_arrived", F.timestamp_millis("arrival_ms")).withWatermark("_arrived", "1 millisecond")
    alerts = rows.groupBy("id").transformWithStateInPandas(RisingTimer(hold_ms), "id string, alert_ms bigint", "append", "eventTime")
    return start_to_table(alerts.withColumn("message", rising_message(F.col("id"))), sink, checkpoint, available_now)


SILENCE_SCHEMAS = {"signs": "id string, arrival_ms bigint, reported boolean",
                   "alerts": "id string, kind string, at_ms bigint, last_seen_ms bigint", "clock": CLOCK_SCHEMA}


def start_silence_alerts(readings: DataFrame, sink: str, checkpoint: str, silence_ms: int = SILENCE_MS,
                         available_now: bool = True) -> StreamingQuery:
    """Report sensors that sent nothing for ``silence_ms`` as soon as any row shows that the time has passed."""
    def step(rows: DataFrame, carried: Tables) -> Tables:
        now = clock_after(rows, "arrival_ms", largest_event_time(carried["clock"]))
        new = rows.where(F.col("id").isNotNull()).select("id", "arrival_ms", F.lit(False).alias("reported"))
        seen = carried["signs"].unionByName(new)
        last = seen.groupBy("id").agg(F.max("arrival_ms").alias("arrival_ms"))
        return {"alerts": silences(seen, now, silence_ms), "clock": clock_table(rows, now),
                "signs": last.withColumn("reported", F.col("arrival_ms") + silence_ms <= F.lit(now).cast("bigint"))}

    return start_carrying(readings, step, lambda tables: {"alerts": tables["alerts"]}, SILENCE_SCHEMAS, {"alerts": sink}, checkpoint, available_now)


SESSION_SCHEMAS = {"pages": ("user string, title string, seq bigint, first_ms bigint, last_ms bigint, edits bigint, byte_diff bigint, "
                             "start_ms bigint, end_ms bigint, closed boolean"), "clock": CLOCK_SCHEMA}


def start_editor_sessions(edits: DataFrame, sink: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS,
                          available_now: bool = True) -> StreamingQuery:
    """Append editing sessions once no edit can continue them; ``finish_editor_sessions`` ends the rest."""
    def step(rows: DataFrame, carried: Tables) -> Tables:
        now = clock_after(rows, "arrival_ms", largest_event_time(carried["clock"]))
        # All pages of an open session reach to its end, so that new edits meet the session, not a page.
        waiting = carried["pages"].where(~F.col("closed")).select("user", "title", "seq", "first_ms", F.col("end_ms").alias("last_ms"), "edits", "byte_diff")
        pages = session_pages(waiting.unionByName(page_totals(rows)), gap_ms)
        return {"pages": pages.withColumn("closed", F.col("end_ms") + gap_ms < F.lit(now).cast("bigint")), "clock": clock_table(rows, now)}

    return start_carrying(edits, step, lambda tables: {"sessions": sessions(tables["pages"].where("closed"))}, SESSION_SCHEMAS,
                          {"sessions": sink}, checkpoint, available_now)


def finish_editor_sessions(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Publish the sessions still open when the feed has ended."""
    finish(spark, lambda tables: {"sessions": sessions(tables["pages"].where(~F.col("closed")))}, SESSION_SCHEMAS, {"sessions": sink}, checkpoint)


def start_distinct_readings(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the first copy of every valid reading to ``table``, however late its copies come.

    The table is partitioned by day of event time; a batch is compared with the days it touches only.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.col("ts_ms") / DAY_MS)
        fresh = first_copies(batch.where(valid_reading())).withColumn("day", day).persist()
        days = [row.day for row in fresh.select("day").distinct().collect()]
        try:
            landed = spark.read.parquet(table).where(F.col("day").isin(days)).select("id", "ts_ms", "temperature")
            fresh_rows = fresh.join(landed, ["id", "ts_ms", "temperature"], "left_anti").select(*fresh.columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            fresh_rows = fresh
        if days:
            fresh_rows.write.mode("append").partitionBy("day").parquet(table)
        fresh.unpersist()

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


SUM_SCHEMAS = {"sums": "id string, window_end_ms bigint, total double, readings bigint"}


def start_corrected_averages(readings: DataFrame, table: str, checkpoint: str, size_ms: int = 1000,
                             available_now: bool = True) -> StreamingQuery:
    """Add every valid reading to its window's published sums, however late it comes.

    A batch writes the sums it adds under its own id, so a replay changes nothing;
    :func:`corrected_averages` reads the table with all corrections put in.
    """
    def step(rows: DataFrame, carried: Tables) -> Tables:
        celsius = rows.where(valid_reading()).select("id", window_end(F.col("ts_ms"), size_ms).alias("window_end_ms"),
                                                     fahrenheit_to_celsius(F.col("temperature")).alias("celsius"))
        return {"sums": celsius.groupBy("id", "window_end_ms").agg(F.sum("celsius").alias("total"), F.count(F.lit(1)).alias("readings"))}

    return start_carrying(readings, step, lambda tables: tables, SUM_SCHEMAS, {"sums": table}, checkpoint, available_now)


def corrected_averages(spark: SparkSession, table: str) -> DataFrame:
    """The current average of every window in a table of sums."""
    return spark.read.parquet(table).groupBy("id", "window_end_ms").agg((F.sum("total") / F.sum("readings")).alias("avg_celsius"))


def latest_readings(readings: DataFrame, n: int) -> DataFrame:
    """The last ``n`` readings of every sensor."""
    newest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("seq")))
    return readings.withColumn("newest", newest).where(F.col("newest") <= n).drop("newest")


READING_SCHEMA = "seq bigint, id string, ts_ms bigint, temperature double"
SPIKE_SCHEMAS = {"recent": READING_SCHEMA, "spikes": f"{READING_SCHEMA}, baseline double"}


def start_temperature_spikes(readings: DataFrame, sink: str, checkpoint: str, limit: float = 20.0, n: int = 21,
                             available_now: bool = True) -> StreamingQuery:
    """Append readings far from the median of their sensor's last ``n``, which are carried across batches."""
    def step(rows: DataFrame, carried: Tables) -> Tables:
        new = rows.where(valid_reading()).select("seq", "id", "ts_ms", "temperature")
        # A sensor that sent nothing keeps its last readings, so all carried rows take part.
        seen = carried["recent"].withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
        return {"spikes": median_spikes(seen, limit, n).where("is_new").drop("is_new"), "recent": latest_readings(seen.drop("is_new"), n)}

    return start_carrying(readings, step, lambda tables: {"spikes": tables["spikes"]}, SPIKE_SCHEMAS, {"spikes": sink}, checkpoint, available_now)


FILE_WORDS = MergedTable(("file_name", "word"), {"cnt": "sum"}, "file_name string, word string, cnt bigint")


def start_keyword_index(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the words of text files as they land, for :func:`current_keyword_index`.

    ``lines`` comes from :func:`eventflow.sources.text.read_line_stream`.
    """
    return start_merging(lines, file_words, FILE_WORDS, table, checkpoint, available_now)


def current_keyword_index(spark: SparkSession, table: str) -> DataFrame:
    """The keyword index of all files so far; a new file changes the scores of earlier ones too."""
    return keyword_index(current_rows(spark, FILE_WORDS, table))


VEHICLES = MergedTable(("vin",), {"latest": "max", "last_fault_ms": "max"}, (
    "vin string, latest struct<sj: bigint, kafka_partition: int, kafka_offset: bigint, soc: double, speed: double, fault: boolean>, "
    "last_fault_ms bigint"))


def start_vehicle_status(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest message of every vehicle; one that comes late never replaces a newer one."""
    return start_merging(records, lambda batch: latest_messages(vehicle_messages(batch)), VEHICLES, table, checkpoint, available_now)


def current_vehicle_status(spark: SparkSession, table: str) -> DataFrame:
    """One status row per vehicle."""
    return status_rows(current_rows(spark, VEHICLES, table))
