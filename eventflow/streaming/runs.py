"""Start the streaming jobs: source folder (or stream), sink tables and a checkpoint.

Every function takes already-opened input streams (see
:func:`eventflow.sources.tables.read_table_stream`, :func:`eventflow.sources.broker.read_topic`)
and returns the started query.  Results are appended to Parquet tables; jobs with
several outputs write one table per output.  Restarting a job with the same checkpoint
folder resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.readings import fahrenheit_to_celsius, reject_reason, valid_reading
from eventflow.functions.text import java_split, words
from eventflow.functions.time import ms_to_utc_text
from eventflow.operators import telemetry as TM
from eventflow.operators.events import LATE_PREFIX, parse_event_lines
from eventflow.streaming import jobs as J
from eventflow.streaming import processors as P
from eventflow.streaming import windows as W
from eventflow.streaming.carried import Tables, start_carrying
from eventflow.streaming.feeds import fire_alert_feed, start_controlled, switch_gate_feed

DELAY_MS = 5000


def _valid(readings: DataFrame) -> DataFrame:
    return readings.where(valid_reading())


def window_job(name: str) -> W.WindowJob:
    """The named sensor window job: size, partial results and published columns."""
    count, total = (F.count(F.lit(1)), "sum", "bigint"), lambda column: (F.sum(column), "sum", "double")
    lowest, highest = (F.min("temperature"), "min", "double"), (F.max("temperature"), "max", "double")
    size, partials, results = {
        "sensor_window_average": (1000, {"total": total(fahrenheit_to_celsius(F.col("temperature"))), "n": count},
                                  {"avg_celsius": F.col("total") / F.col("n")}),
        "window_min_temperature": (15_000, {"lowest": lowest}, {"min_temp": F.col("lowest")}),
        "window_avg_temperature": (15_000, {"total": total("temperature"), "n": count}, {"avg_temp": F.col("total") / F.col("n")}),
        "window_min_max_temperature": (5000, {"lowest": lowest, "highest": highest},
                                       {"min_temp": F.col("lowest"), "max_temp": F.col("highest")}),
        "custom_window_count": (30_000, {"n": count}, {"cnt": F.col("n")}),
    }[name]
    return W.WindowJob({"id": "string"}, "ts_ms", size, DELAY_MS, partials, results)


def marker_window_job() -> W.WindowJob:
    """Mean temperature per sensor and 15-second window on the marker sensor's clock, 60 s behind."""
    partials = {"total": (F.sum("temperature"), "sum", "double"), "n": (F.count(F.lit(1)), "sum", "bigint")}
    results = {"readings": F.col("n"), "avg_temp": F.col("total") / F.col("n"), "closed_by_seq": F.col("closed_by_seq")}
    return W.WindowJob({"id": "string"}, "ts_ms", 15_000, 60_000, partials, results, marker=F.col("id") == "sensor_1")


def late_side_job(size_ms: int = 10_000) -> W.WindowJob:
    """Counts per sensor and window, with the rows of closed windows aside."""
    return W.WindowJob({"id": "string"}, "ts_ms", size_ms, DELAY_MS, {"n": (F.count(F.lit(1)), "sum", "bigint")},
                       {"cnt": F.col("n")}, {"seq": "bigint", "id": "string", "ts_ms": "bigint", "temperature": "double"})


def edit_total_job() -> W.WindowJob:
    """Signed byte totals per editor and 5-second window of arrival.

    Arrival times never fall, so a delay of one millisecond makes no row late.
    """
    return W.WindowJob({"user": "string"}, "arrival_ms", 5000, 1, {"total": (F.sum(F.col("byte_diff").cast("bigint")), "sum", "bigint")},
                       {"byte_total": F.col("total")})


def token_count_job(render: bool = True) -> W.WindowJob:
    """Raw tokens per 5-second window of arrival, rendered ``word : count`` if asked."""
    line = {"line": F.concat(F.col("word"), F.lit(" : "), F.col("n"))} if render else {}
    return W.WindowJob({"word": "string"}, "arrival_ms", 5000, 1, {"n": (F.count(F.lit(1)), "sum", "bigint")}, {"cnt": F.col("n")} | line)


def start_window_job(readings: DataFrame, job: W.WindowJob, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the closed windows of a sensor window job to ``sink``.

    ``finish_windows`` publishes the open ones when the feed has ended.
    """
    return W.start_windows(_valid(readings), job, {"windows": sink}, checkpoint, available_now)


def start_sensor_window_average(readings: DataFrame, sink: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """The flagship stream: mean Celsius per sensor and one-second window, 5 s watermark."""
    return start_window_job(readings, window_job("sensor_window_average"), sink, checkpoint, available_now)


def start_edit_byte_totals(edits: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Signed byte totals per editor and 5-second processing-time window."""
    rows = edits.where(F.col("user").isNotNull() & F.col("byte_diff").isNotNull())
    return W.start_windows(rows, edit_total_job(), {"windows": sink}, checkpoint, available_now)


def start_token_counts(lines: DataFrame, separator: str, sink: str, checkpoint: str,
                       render: bool = True, available_now: bool = True) -> StreamingQuery:
    """Raw tokens counted per 5-second processing-time window, rendered ``word : count``."""
    tokens = lines.select("seq", "arrival_ms", F.explode(java_split(F.col("value"), separator)).alias("word"))
    return W.start_windows(tokens, token_count_job(render), {"windows": sink}, checkpoint, available_now)


def start_running_word_count(lines: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    occ = lines.select("seq", F.posexplode(words(F.col("value"))).alias("pos", "word"))
    out = J.keyed_process(occ, "word", ["seq", "pos"], P.WordCount(),
                          "seq bigint, pos int, word string, cnt bigint")
    return J.start_to_table(out, sink, checkpoint, available_now)


def start_rolling_sum(values: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    rows = values.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    out = J.keyed_process(rows, "key", ["seq"], P.RunningSum(),
                          "seq bigint, key bigint, sum_value bigint, other int")
    return J.start_to_table(out, sink, checkpoint, available_now)


def start_count_window_average(values: DataFrame, sink: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    rows = values.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    out = J.keyed_process(rows, "key", ["seq"], P.PairAverage(), "key bigint, seq bigint, avg bigint")
    return J.start_to_table(out, sink, checkpoint, available_now)


def start_rolling_list_concat(lists: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    out = J.keyed_process(lists.where(F.col("key").isNotNull()), "key", ["seq"], P.ListConcat(),
                          "seq bigint, key string, items_so_far array<string>")
    return J.start_to_table(out, sink, checkpoint, available_now)


def start_running_max_reading(readings: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    out = J.keyed_process(_valid(readings), "id", ["seq"], P.RunningMaxRow(),
                          "seq bigint, id string, max_seq bigint, ts_ms bigint, temperature double")
    return J.start_to_table(out, sink, checkpoint, available_now)


def start_fire_alerts(readings: DataFrame, smoke: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Hot readings while the smoke level at their arrival is High; see ``finish_controlled``."""
    return start_controlled(_valid(readings), smoke, fire_alert_feed(), sink, checkpoint, available_now)


def start_gated_readings(readings: DataFrame, switches: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Readings that arrive while a switch holds their gate open; see ``finish_controlled``."""
    return start_controlled(_valid(readings), switches, switch_gate_feed(), sink, checkpoint, available_now)


def start_late_split(readings: DataFrame, on_time: str, late: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """On-time readings to one table, late ones (with a notice) to another."""
    rows = J.late_reading_split(_valid(readings), DELAY_MS)
    rows = rows.withColumn("output", F.when(F.col("is_late"), "late").otherwise("on_time")) \
        .withColumn("message", F.when(F.col("is_late"),
                                      F.concat(F.lit("*** late reading *** "), F.col("id"))))
    return J.write_tagged(rows, "output", {"on_time": on_time, "late": late}, checkpoint, available_now)


def start_late_side_windows(readings: DataFrame, counts: str, late: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Counts per sensor and window to one table; rows of closed windows to a side table."""
    return W.start_windows(_valid(readings), late_side_job(), {"windows": counts, "late": late}, checkpoint, available_now)


def start_late_updates(readings: DataFrame, sink: str, checkpoint: str, size_ms: int = 10_000,
                       lateness_ms: int = 5000, available_now: bool = True) -> StreamingQuery:
    """Window counts per sensor with allowed lateness: first results and late updates."""
    step = W.late_update_step("ts_ms", size_ms, DELAY_MS, lateness_ms)
    return start_carrying(_valid(readings), step, W.publish_updates, W.UPDATE_SCHEMAS, {"counts": sink}, checkpoint, available_now)


def start_early_counts(readings: DataFrame, sink: str, checkpoint: str, size_ms: int = 30_000,
                       every_ms: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Early cumulative counts per sensor window once per watermark second, then final."""
    step = W.early_count_step("ts_ms", size_ms, DELAY_MS, every_ms)
    return start_carrying(_valid(readings), step, W.publish_early, W.EARLY_SCHEMAS, {"counts": sink}, checkpoint, available_now)


def start_freezing_alarms(readings: DataFrame, main: str, alarms: str, checkpoint: str,
                          below: float = 32.0, available_now: bool = True) -> StreamingQuery:
    rows = _valid(readings).select("seq", "id", "ts_ms", "temperature")
    tagged = rows.withColumn("output", F.array(F.lit("main"), F.when(F.col("temperature") < below,
                                                                      F.lit("alarm")))) \
        .withColumn("output", F.explode(F.filter("output", lambda x: x.isNotNull()))) \
        .withColumn("message", F.when(F.col("output") == "alarm",
                                      F.concat(F.lit("Freezing Alarm for "), F.col("id"))))
    return J.write_tagged(tagged, "output", {"main": main, "alarm": alarms}, checkpoint, available_now)


def start_readings_quarantine(readings: DataFrame, clean: str, quarantine: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    tagged = readings.withColumn("reason", reject_reason()) \
        .withColumn("output", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    return J.write_tagged(tagged, "output", {"clean": clean, "quarantine": quarantine},
                          checkpoint, available_now)


def start_text_landing(lines: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Land text lines unchanged; the file sink's commit log makes each line land once."""
    return J.start_to_table(lines.select("seq", "arrival_ms", "file_name", "value"), sink,
                            checkpoint, available_now)


def start_fault_landing(messages: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    return J.start_landing(messages, target, checkpoint, available_now)


def start_fault_feed(messages: DataFrame, main: str, quarantine: str, checkpoint: str,
                     strict: bool = False, available_now: bool = True) -> StreamingQuery:
    """Faults and heartbeats to the main table, rejects to quarantine (or fail when strict)."""
    feed = TM.fault_feed(messages)
    if strict:
        feed = feed.withColumn("kind", F.when(F.col("kind") == "reject", F.raise_error(
            F.concat(F.lit("bad telemetry message at offset "), F.col("kafka_offset").cast("string"))))
            .otherwise(F.col("kind")))
    feed = feed.withColumn("output", F.when(F.col("kind") == "reject", "quarantine").otherwise("main"))
    return J.write_tagged(feed, "output", {"main": main, "quarantine": quarantine}, checkpoint,
                          available_now)


def event_report_job(size_ms: int = 5000) -> W.WindowJob:
    """Windows of parsed events by name under a zero-delay watermark, reported as ``name,start,end``."""
    end = F.col("window_end_ms")
    line = F.concat_ws(",", F.col("name"), ms_to_utc_text(end - size_ms), ms_to_utc_text(end))
    return W.WindowJob({"name": "string"}, "ts_ms", size_ms, 0, {"n": (F.count(F.lit(1)), "sum", "bigint")}, {"line": line},
                       {"seq": "bigint", "name": "string", "datetime": "string"})


def start_event_report(lines: DataFrame, windows: str, late: str, quarantine: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Events keyed by name into windows with a zero-delay watermark: window reports,
    late-event notices and rejected lines, each in its own table."""
    job = event_report_job()
    count_windows = W.window_step(job)

    def step(rows: DataFrame, carried: Tables) -> Tables:
        parsed = parse_event_lines(rows)
        return count_windows(parsed.where(~F.col("rejected")), carried) | {
            "rejects": parsed.where("rejected").select("seq", F.col("value").alias("line"))}

    def publish(tables: Tables) -> Tables:
        notice = F.concat(F.lit(LATE_PREFIX + "|name:"), F.col("name"), F.lit("|datetime:"), F.col("datetime"))
        found = W.publish_windows(job, True)(tables)
        return found | {"late": found["late"].withColumn("line", notice), "rejects": tables["rejects"]}

    return start_carrying(lines, step, publish, job.schemas() | {"rejects": "seq bigint, line string"},
                          {"windows": windows, "late": late, "rejects": quarantine}, checkpoint, available_now)
