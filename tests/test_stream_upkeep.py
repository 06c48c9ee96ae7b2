"""Alerts, sessions and kept tables on streams against the recorded jobs, with a restart in between.

The readings named in the tests are made up.
"""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.operators import temporal as TP
from eventflow.operators import transforms as T
from eventflow.operators.gaps import silences
from eventflow.operators.text import file_words, keyword_index
from eventflow.operators.vehicles import latest_messages, status_rows, vehicle_messages
from eventflow.plans import edits, lateness, sensors, udfs
from eventflow.sources.text import read_line_stream
from eventflow.streaming import runs, upkeep
from eventflow.streaming import windows as SW
from eventflow.streaming.merged import start_merging
from feeds import finished, head
from support import normalise
from test_stream_windows import readings_table, replay, rows_of


@pytest.fixture
def recorded(data_root, tmp_path):
    """Part of the recorded feeds as a folder of tables."""
    folder = str(tmp_path / "recorded")
    os.makedirs(folder)
    for name, rows in (("sensor_readings", 700), ("page_edits", 300)):
        pq.write_table(head(f"{data_root}/odd/{name}.parquet", rows), f"{folder}/{name}.parquet")
    return folder


def test_a_sensor_that_falls_silent_after_a_rise_still_alerts(spark, tmp_path):
    table = readings_table([(k, at, name, at, value) for k, (at, name, value) in enumerate((
        (10_000, "a", 50.0), (10_100, "a", 51.0), (10_200, "b", 60.0), (10_900, "b", 59.0), (15_000, "b", 58.0), (19_000, "b", 57.0),
        (19_000, "b", 58.0), (22_000, "c", 1.0)))])
    sink = str(tmp_path / "alerts")
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), (2, 1, 2),
           lambda s: upkeep.start_rising_alerts(s, sink, str(tmp_path / "checkpoint")))
    want = TP.rising_alerts(T.valid_readings(spark.createDataFrame(table)))
    assert rows_of(spark, sink, "id", "alert_ms") == normalise(want.collect())
    assert {tuple(row) for row in want.collect()} == {("a", 11_100), ("b", 20_000)}


def test_silence_is_reported_when_due(spark, tmp_path, recorded):
    table = pq.read_table(f"{recorded}/sensor_readings.parquet").sort_by("seq")
    sink = str(tmp_path / "alerts")
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), (150, 30, 200),
           lambda s: upkeep.start_silence_alerts(s, sink, str(tmp_path / "checkpoint"), silence_ms=700))
    seen = spark.createDataFrame(table.select(["id", "arrival_ms"])).withColumn("reported", F.lit(False))
    want = normalise(silences(seen, max(table["arrival_ms"].to_pylist()), 700).select("id", "kind", "at_ms", "last_seen_ms").collect())
    assert want and rows_of(spark, sink, "id", "kind", "at_ms", "last_seen_ms") == want


def test_sessions_span_batches(spark, tmp_path, recorded):
    table = pq.read_table(f"{recorded}/page_edits.parquet").sort_by("seq")
    sink, checkpoint = str(tmp_path / "sessions"), str(tmp_path / "checkpoint")
    replay(spark, table, "page_edits", str(tmp_path / "source"), (90, 60, 10), lambda s: upkeep.start_editor_sessions(s, sink, checkpoint))
    upkeep.finish_editor_sessions(spark, sink, checkpoint)
    want = edits.editor_session_job(spark, recorded)
    assert rows_of(spark, sink, *want.columns) == normalise(want.collect())


def test_marker_clock_closes_windows_of_all_sensors(spark, tmp_path, recorded):
    table = pq.read_table(f"{recorded}/sensor_readings.parquet").sort_by("seq")
    sink, checkpoint, job = str(tmp_path / "windows"), str(tmp_path / "checkpoint"), runs.marker_window_job()
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), (100, 350), lambda s: runs.start_window_job(s, job, sink, checkpoint))
    SW.finish_windows(spark, job, {"windows": sink}, checkpoint)
    want = lateness.marker_window_average_job(spark, recorded)
    assert want.where("closed_by_seq is not null").count() > 0
    assert rows_of(spark, sink, *want.columns) == normalise(want.collect())


def test_copies_are_removed_however_late_and_replays_add_none(spark, tmp_path, recorded):
    table = pq.read_table(f"{recorded}/sensor_readings.parquet").sort_by("seq")
    landed = str(tmp_path / "landed")
    for attempt in ("first", "replayed"):
        replay(spark, table, "sensor_readings", str(tmp_path / attempt), (200, 300),
               lambda s: upkeep.start_distinct_readings(s, landed, str(tmp_path / f"checkpoint-{attempt}")))
    want = sensors.reading_dedup_job(spark, recorded)
    assert rows_of(spark, landed, *want.columns) == normalise(want.collect())


def test_corrected_table_equals_a_full_recomputation(spark, tmp_path, recorded):
    table = pq.read_table(f"{recorded}/sensor_readings.parquet").sort_by("seq")
    sums = str(tmp_path / "sums")
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), (200, 300),
           lambda s: upkeep.start_corrected_averages(s, sums, str(tmp_path / "checkpoint")))
    found = upkeep.corrected_averages(spark, sums)
    corrections = lateness.window_average_correction_job(spark, recorded)
    published = lateness.sensor_window_average_job(spark, recorded)
    put_in = published.join(corrections, ["id", "window_end_ms"], "left_anti").unionByName(
        corrections.select("id", "window_end_ms", F.col("corrected_avg").alias("avg_celsius")))
    assert corrections.count() > 0
    assert normalise(found.collect()) == normalise(put_in.collect())


def test_spikes_are_measured_against_readings_of_earlier_batches(spark, tmp_path):
    # Sensor "b" reports rarely and "a" jumps for good after a while, so that the median follows late.
    degrees = lambda k: 50.0 + k % 7 + 20.5 * (k % 23 == 5) + 25.0 * (k > 120)
    rows = [(k, k * 100, "b" if k % 40 == 0 else "a", k * 100, degrees(k)) for k in range(1, 240)]
    table = readings_table(rows)
    sink = str(tmp_path / "spikes")
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), (100, 7, 60),
           lambda s: upkeep.start_temperature_spikes(s, sink, str(tmp_path / "checkpoint")))
    want, seen = [], {}
    for seq, _, name, _, value in rows:
        before = sorted(seen.setdefault(name, [])[-21:])
        if before and abs(value - before[(len(before) - 1) // 2]) > 20:
            want.append((seq, name, value, before[(len(before) - 1) // 2]))
        seen[name].append(value)
    assert len(want) > 10
    assert rows_of(spark, sink, "seq", "id", "temperature", "baseline") == normalise(want)


def test_late_and_repeated_messages_leave_the_vehicle_status(spark, tmp_path, data_root):
    table = pq.read_table(f"{data_root}/odd/fault_records.parquet").slice(0, 600)
    want = None
    for attempt, rows in (("ahead", table), ("backwards", table.take(list(range(table.num_rows))[::-1]))):
        path, checkpoint = str(tmp_path / attempt), str(tmp_path / f"{attempt}-checkpoint")
        replay(spark, rows, "fault_records", str(tmp_path / f"{attempt}-source"), (200, 100, 250),
               lambda s: upkeep.start_vehicle_status(s, path, checkpoint))
        found = normalise(upkeep.current_vehicle_status(spark, path).collect())
        want = want or normalise(status_rows(latest_messages(vehicle_messages(spark.createDataFrame(table)))).collect())
        assert found == want


def test_a_new_file_changes_the_scores_of_earlier_ones(spark, tmp_path):
    folder, path, checkpoint = tmp_path / "files", str(tmp_path / "index"), str(tmp_path / "checkpoint")
    folder.mkdir()
    texts = ["red red green\n", "Red blue\n\n", "--\n", "green\ngreen größe\n"]
    for k, text in enumerate(texts):
        (folder / f"{k}.txt").write_text(text, encoding="utf-8")
        lines = read_line_stream(spark, str(folder))
        finished(start_merging(lines, file_words, upkeep.FILE_WORDS, path, checkpoint, batches_per_snapshot=2))
        every = spark.createDataFrame([(str(n), line) for n, text in enumerate(texts[:k + 1]) for line in text.splitlines()],
                                      "file_name string, value string")
        found = upkeep.current_keyword_index(spark, path).withColumn("file_name", F.regexp_extract("file_name", r"(\d)\.txt$", 1))
        assert normalise(found.collect()) == normalise(keyword_index(file_words(every)).collect())
    scores = {(row.file_name, row.word): row.score for row in found.collect()}
    assert scores["0", "red"] == pytest.approx(2 * math.log(4 / 2))


def test_a_callers_function_runs_once_per_closed_window(spark, tmp_path, recorded):
    table = pq.read_table(f"{recorded}/sensor_readings.parquet").sort_by("seq")
    sink, checkpoint = str(tmp_path / "windows"), str(tmp_path / "checkpoint")
    job = SW.CallerWindows({"seq": "bigint", "id": "string", "ts_ms": "bigint", "temperature": "double"}, "ts_ms", 15_000, 5000,
                           udfs.window_steadiness)
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), (150, 30, 200),
           lambda s: SW.start_window_function(T.valid_readings(s), job, sink, checkpoint))
    SW.finish_window_function(spark, job, sink, checkpoint)
    want = udfs.window_function_stream_udf(spark, recorded)
    assert rows_of(spark, sink, *want.columns) == normalise(want.collect())
