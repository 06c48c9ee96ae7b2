"""Streams give the recorded jobs' results, whatever files their input comes in.

Each feed is cut into files at uneven places, one file is one micro-batch, and the query is
stopped and started again in between.  The readings are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from eventflow.operators import temporal as TP
from eventflow.operators import text as X
from eventflow.operators import transforms as T
from eventflow.operators import windows as W
from eventflow.sources.tables import read_table_stream
from eventflow.streaming import feeds as two_feeds
from eventflow.streaming import runs
from eventflow.streaming import windows as SW
from feeds import finished, head, write_files
from support import normalise

CUTS = {"sizes": [(9, 1, 14, 60), (30, 30, 30)]}


def replay(spark, table: pa.Table, name: str, source: str, sizes: tuple[int, ...], start) -> None:
    """One file for each size, the rest in a last one; the query runs anew for every two files."""
    at = written = 0
    for size in [*sizes, table.num_rows]:
        part = table.slice(at, size)
        if part.num_rows:
            written += write_files(source, part, part.num_rows, start=written)
        at += size
        if written % 2 == 0 or at >= table.num_rows:
            finished(start(read_table_stream(spark, source, name)))


def readings_table(rows) -> pa.Table:
    seq, arrival, names, times, degrees = zip(*rows)
    return pa.table({"seq": pa.array(seq, pa.int64()), "arrival_ms": pa.array(arrival, pa.int64()), "id": pa.array(names),
                     "ts_ms": pa.array(times, pa.int64()), "temperature": pa.array(degrees, pa.float64())})


@pytest.fixture
def readings(data_root):
    """Recorded readings with some sensors that stop sending and some rows far behind."""
    table = head(f"{data_root}/odd/sensor_readings.parquet", 110)
    return table.cast(pa.schema([("seq", pa.int64()), ("arrival_ms", pa.int64()), ("id", pa.string()), ("ts_ms", pa.int64()),
                                 ("temperature", pa.float64())]))


def batch(spark, table: pa.Table):
    return spark.createDataFrame(table)


def rows_of(spark, folder: str, *columns: str) -> Counter:
    return normalise(spark.read.parquet(folder).select(*columns).collect())


@pytest.mark.parametrize("sizes", [(1, 1, 1, 1), (2, 1), (5,)])
def test_a_row_late_by_one_batch_is_not_counted(spark, tmp_path, sizes):
    table = readings_table([(k, t * 1000, "s", t * 1000, 50.0) for k, t in enumerate((101, 116, 102, 140, 180))])
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    replay(spark, table, "sensor_readings", str(tmp_path / "source"), sizes, lambda s: runs.start_sensor_window_average(s, sink, checkpoint))
    assert {row.window_end_ms for row in spark.read.parquet(sink).collect()} == {102_000, 117_000, 141_000}
    for _ in range(2):  # finishing twice changes nothing
        SW.finish_windows(spark, runs.window_job("sensor_window_average"), {"windows": sink}, checkpoint)
    assert Counter(row.window_end_ms for row in spark.read.parquet(sink).collect()) == Counter([102_000, 117_000, 141_000, 181_000])


@pytest.mark.parametrize("sizes", CUTS["sizes"])
def test_window_averages_and_late_rows(spark, tmp_path, readings, sizes):
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    replay(spark, readings, "sensor_readings", str(tmp_path / "source"), sizes, lambda s: runs.start_sensor_window_average(s, sink, checkpoint))
    SW.finish_windows(spark, runs.window_job("sensor_window_average"), {"windows": sink}, checkpoint)
    valid = T.valid_readings(batch(spark, readings))
    want = W.tumbling_aggregate(T.to_celsius(valid), ["id"], "ts_ms", 1000, [F.avg("celsius")], delay_ms=5000)
    assert rows_of(spark, sink, "id", "window_end_ms", "avg_celsius") == normalise(want.collect())

    counts, late, checkpoint = (str(tmp_path / name) for name in ("counts", "late", "checkpoint2"))
    replay(spark, readings, "sensor_readings", str(tmp_path / "source2"), sizes,
           lambda s: runs.start_late_side_windows(s, counts, late, checkpoint))
    SW.finish_windows(spark, runs.late_side_job(), {"windows": counts}, checkpoint)
    want_counts, want_late = W.late_side_split(valid, "id", "ts_ms", 10_000, 5000)
    assert rows_of(spark, counts, "id", "window_end_ms", "cnt") == normalise(want_counts.collect())
    assert rows_of(spark, late, "seq", "id") == normalise(want_late.select("seq", "id").collect())
    assert want_late.count() > 0


@pytest.mark.parametrize("sizes", CUTS["sizes"])
def test_late_updates_and_early_counts(spark, tmp_path, readings, sizes):
    valid = T.valid_readings(batch(spark, readings))
    sink, checkpoint = str(tmp_path / "updates"), str(tmp_path / "checkpoint")
    replay(spark, readings, "sensor_readings", str(tmp_path / "source"), sizes, lambda s: runs.start_late_updates(s, sink, checkpoint))
    SW.finish_updates(spark, sink, checkpoint)
    want = W.late_updates(valid, "id", "ts_ms", 10_000, 5000, 5000)
    assert rows_of(spark, sink, "id", "window_end_ms", "cnt", "kind") == normalise(want.collect())

    sink, checkpoint = str(tmp_path / "early"), str(tmp_path / "checkpoint2")
    replay(spark, readings, "sensor_readings", str(tmp_path / "source2"), sizes, lambda s: runs.start_early_counts(s, sink, checkpoint))
    SW.finish_early(spark, sink, checkpoint)
    columns = ("id", "window_end_ms", "wm_ms", "cnt", "is_final")
    assert rows_of(spark, sink, *columns) == normalise(W.early_counts(valid, "id", "ts_ms", 30_000, 5000).select(*columns).collect())


def test_a_switch_opens_the_gate_for_later_readings_only(spark, tmp_path):
    readings = readings_table([(1, 100, "a", 100, 50.0), (3, 4500, "a", 4500, 50.0)])
    switches = pa.table({"seq": pa.array([2], pa.int64()), "arrival_ms": pa.array([4000], pa.int64()), "id": ["a"],
                         "duration_ms": pa.array([1000], pa.int64())})
    write_files(str(tmp_path / "r"), readings, 2)
    write_files(str(tmp_path / "s"), switches, 1)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    finished(runs.start_gated_readings(read_table_stream(spark, str(tmp_path / "r"), "sensor_readings"),
                                       read_table_stream(spark, str(tmp_path / "s"), "filter_switches"), sink, checkpoint))
    assert spark.read.parquet(sink).count() == 0  # the switch feed may still send rows for the second reading
    two_feeds.finish_controlled(spark, two_feeds.switch_gate_feed(), sink, checkpoint)
    assert [row.seq for row in spark.read.parquet(sink).collect()] == [3]


@pytest.mark.parametrize("files", [(1, 4), (5, 2)])
def test_feeds_cut_into_different_numbers_of_files(spark, tmp_path, data_root, files):
    base = f"{data_root}/sf0.001"
    readings = head(f"{base}/sensor_readings.parquet", 2000)
    valid = T.valid_readings(spark.createDataFrame(readings.to_pandas()))
    for name, table, rows, start, feed, recorded in (
            ("gate", "filter_switches", 10, runs.start_gated_readings, two_feeds.switch_gate_feed(), TP.gate_readings),
            ("fire", "smoke_levels", 20, runs.start_fire_alerts, two_feeds.fire_alert_feed(), TP.fire_alerts)):
        control = head(f"{base}/{table}.parquet", rows)
        source, other, sink, checkpoint = (str(tmp_path / f"{name}-{part}") for part in ("readings", "control", "sink", "checkpoint"))
        write_files(source, readings, -(-2000 // files[0]))
        write_files(other, control, -(-rows // files[1]))
        finished(start(read_table_stream(spark, source, "sensor_readings"), read_table_stream(spark, other, table), sink, checkpoint))
        two_feeds.finish_controlled(spark, feed, sink, checkpoint)
        want = recorded(valid, spark.createDataFrame(control.to_pandas())).select("seq")
        assert rows_of(spark, sink, "seq") == normalise(want.collect())


def test_processing_time_windows(spark, tmp_path, data_root):
    lines = head(f"{data_root}/odd/text_lines.parquet", 200)
    sink, checkpoint = str(tmp_path / "tokens"), str(tmp_path / "checkpoint")
    replay(spark, lines, "text_lines", str(tmp_path / "source"), (70, 41), lambda s: runs.start_token_counts(s, " ", sink, checkpoint, render=False))
    SW.finish_windows(spark, runs.token_count_job(render=False), {"windows": sink}, checkpoint)
    want = X.windowed_token_counts(spark.createDataFrame(lines.to_pandas()), " ")
    assert rows_of(spark, sink, *want.columns) == normalise(want.collect())
