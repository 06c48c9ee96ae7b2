"""Streaming forms agree with the recorded forms, and survive a restart.

Input files are written one micro-batch at a time; each job runs once over the first
part, stops, and is restarted from its checkpoint over the rest.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventflow.operators import running as R
from eventflow.operators import transforms as T
from eventflow.operators.watermarks import is_behind_watermark, with_watermark
from eventflow.sources.tables import read_table_stream
from eventflow.streaming import runs
from feeds import finished, head, write_files
from support import normalise


def _run_twice(spark, table: pa.Table, name: str, chunk: int, tmp, start, split: float = 0.5):
    """Replay ``table`` into a folder in two parts, running the started query after each."""
    source = str(tmp / "source")
    cut = int(table.num_rows * split)
    n = write_files(source, table.slice(0, cut), chunk)
    finished(start(read_table_stream(spark, source, name)))
    write_files(source, table.slice(cut), chunk, start=n)
    finished(start(read_table_stream(spark, source, name)))


def _batch(spark, table: pa.Table):
    return spark.createDataFrame(table.to_pandas())


@pytest.fixture
def readings(data_root):
    return head(f"{data_root}/sf0.001/sensor_readings.parquet", 40)


def test_late_split_stream_matches_recorded(spark, tmp_path, readings):
    on_time, late, ckpt = str(tmp_path / "on"), str(tmp_path / "late"), str(tmp_path / "ckpt")
    _run_twice(spark, readings, "sensor_readings", 1, tmp_path,
               lambda s: runs.start_late_split(s, on_time, late, ckpt))
    got = spark.read.parquet(on_time).unionByName(spark.read.parquet(late), allowMissingColumns=True)
    got = Counter((r["seq"], r["is_late"]) for r in got.collect())
    want = with_watermark(T.valid_readings(_batch(spark, readings)), 5000)
    want = Counter((r["seq"], r["l"]) for r in want.select(
        "seq", is_behind_watermark(F.col("ts_ms"), F.col("wm_ms")).alias("l")).collect())
    assert got == want
    assert all(r["message"].startswith("*** late reading *** ")
               for r in spark.read.parquet(late).collect())


def test_keyed_running_jobs_match_recorded(spark, tmp_path, data_root):
    values = head(f"{data_root}/odd/keyed_values.parquet", 300)
    sums, pairs = str(tmp_path / "sums"), str(tmp_path / "pairs")
    _run_twice(spark, values, "keyed_values", 60, tmp_path / "a",
               lambda s: runs.start_rolling_sum(s, sums, str(tmp_path / "c1")))
    _run_twice(spark, values, "keyed_values", 60, tmp_path / "b",
               lambda s: runs.start_count_window_average(s, pairs, str(tmp_path / "c2")))
    batch = _batch(spark, values)
    want = R.running_sum(batch).select("seq", "key", "sum_value", "other")
    assert normalise(spark.read.parquet(sums).select("seq", "key", "sum_value", "other").collect()) \
        == normalise(want.collect())
    want = R.count_window_average(batch).select("key", "seq", "avg")
    assert normalise(spark.read.parquet(pairs).select("key", "seq", "avg").collect()) == normalise(want.collect())


def test_list_concat_and_running_max_streams(spark, tmp_path, data_root, readings):
    lists = head(f"{data_root}/odd/tag_lists.parquet", 200)
    out = str(tmp_path / "lists")
    _run_twice(spark, lists, "tag_lists", 50, tmp_path / "a",
               lambda s: runs.start_rolling_list_concat(s, out, str(tmp_path / "c1")))
    want = R.running_concat(_batch(spark, lists)).select("seq", "key", "items_so_far")
    assert normalise(spark.read.parquet(out).select("seq", "key", "items_so_far").collect()) \
        == normalise(want.collect())
    best = str(tmp_path / "best")
    _run_twice(spark, readings, "sensor_readings", 10, tmp_path / "b",
               lambda s: runs.start_running_max_reading(s, best, str(tmp_path / "c2")))
    want = R.running_max_row(T.valid_readings(_batch(spark, readings))).select(
        "seq", "id", "max_seq", "max_ts_ms", "max_temperature")
    assert normalise(spark.read.parquet(best).select("seq", "id", "max_seq", "ts_ms", "temperature")
                     .collect()) == normalise(want.collect())


def test_text_landing_exactly_once_across_restart(spark, tmp_path, data_root):
    lines = head(f"{data_root}/odd/text_lines.parquet", 120)
    sink = str(tmp_path / "landed")
    _run_twice(spark, lines, "text_lines", 20, tmp_path,
               lambda s: runs.start_text_landing(s, sink, str(tmp_path / "ckpt")))
    got = spark.read.parquet(sink).collect()
    assert normalise(got) == normalise(_batch(spark, lines).select("seq", "arrival_ms", "file_name", "value").collect())


def test_fault_landing_is_idempotent(spark, tmp_path, data_root):
    msgs = head(f"{data_root}/odd/fault_records.parquet", 400, sort_by="kafka_offset")
    target = str(tmp_path / "landed")
    for attempt in range(2):
        source = str(tmp_path / f"source{attempt}")
        write_files(source, msgs, 100)
        finished(runs.start_fault_landing(read_table_stream(spark, source, "fault_records"), target,
                                         str(tmp_path / f"ckpt{attempt}")))
    landed = spark.read.parquet(target)
    keys = [(r["kafka_partition"], r["kafka_offset"]) for r in landed.collect()]
    assert len(keys) == len(set(keys)) == len(set(zip(msgs.column("kafka_partition").to_pylist(),
                                                      msgs.column("kafka_offset").to_pylist())))
    assert spark.read.parquet(os.path.join(target, "_offsets")).count() > 0


def test_running_word_count_stream_matches_recorded(spark, tmp_path, data_root):
    lines = head(f"{data_root}/odd/text_lines.parquet", 60)
    sink = str(tmp_path / "counts")
    _run_twice(spark, lines, "text_lines", 15, tmp_path,
               lambda s: runs.start_running_word_count(s, sink, str(tmp_path / "ckpt")))
    from eventflow.operators.text import running_word_count
    want = running_word_count(_batch(spark, lines))
    assert normalise(spark.read.parquet(sink).select("seq", "pos", "word", "cnt").collect()) == \
        normalise(want.collect())


def test_tagged_outputs_for_alarms_and_quarantine(spark, tmp_path, data_root):
    rows = head(f"{data_root}/odd/sensor_readings.parquet", 500)
    main, alarms = str(tmp_path / "main"), str(tmp_path / "alarms")
    _run_twice(spark, rows, "sensor_readings", 100, tmp_path / "a",
               lambda s: runs.start_freezing_alarms(s, main, alarms, str(tmp_path / "c1")))
    batch = T.valid_readings(_batch(spark, rows))
    want_main, want_alarms = T.freezing_alarms(batch)
    assert spark.read.parquet(main).count() == want_main.count()
    assert Counter(r["message"] for r in spark.read.parquet(alarms).collect()) == \
        Counter(r["message"] for r in want_alarms.collect())
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "q")
    _run_twice(spark, rows, "sensor_readings", 100, tmp_path / "b",
               lambda s: runs.start_readings_quarantine(s, clean, quarantine, str(tmp_path / "c2")))
    assert spark.read.parquet(clean).count() == batch.count()
    assert spark.read.parquet(quarantine).count() == rows.num_rows - batch.count()
