"""Windows closed by the marker sensor, on made-up readings around the times at which windows close."""

from __future__ import annotations

import random

import pytest

from eventflow.plans.lateness import marker_window_average_job
from eventflow.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(5)
    rows = []
    for seq in range(600):
        clock = seq * 400 - 60_000
        # Half of the readings lie on the last or first millisecond of a window.
        ts = draw.choice([clock - clock % 15_000 - draw.choice([0, 1, 2]), clock + draw.randrange(-90_000, 20_000)])
        rows.append((seq, seq, draw.choice(["sensor_1", "sensor_2", "Sensor_1"]), ts, float(draw.randrange(90))))
    rows += [(600, 600, None, 0, 1.0), (601, 601, "sensor_1", None, 1.0), (602, 602, "sensor_1", 10**9, None),
             (603, 603, "sensor_1", 10**9, float("nan")), (604, 604, "sensor_2", 10**8, 5.0)]
    base = str(tmp_path_factory.mktemp("readings"))
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(f"{base}/sensor_readings.parquet")
    return base, [row for row in rows if None not in row and row[4] == row[4]]


def test_windows_and_the_markers_that_close_them(spark, folder):
    base, rows = folder
    windows, clock = {}, None
    for _, _, name, ts, value in rows:
        end = ts - ts % 15_000 + 15_000
        if clock is None or end - 1 > clock - 60_000:
            windows.setdefault((name, end), []).append(value)
        if name == "sensor_1":
            clock = ts if clock is None else max(clock, ts)
    closers = {end: min((row[0] for row in rows if row[2] == "sensor_1" and row[3] - 60_000 >= end - 1), default=None)
               for _, end in windows}
    found = {(row.id, row.window_end_ms): row for row in marker_window_average_job(spark, base).collect()}
    assert {key: (row.readings, row.closed_by_seq) for key, row in found.items()} == {
        key: (len(values), closers[key[1]]) for key, values in windows.items()}
    assert all(found[key].avg_temp == pytest.approx(sum(values) / len(values)) for key, values in windows.items())
    assert None in closers.values() and len(set(closers.values())) > 5


def test_closing_markers_are_found_without_reading_all_readings_again(spark, folder):
    files = marker_window_average_job(spark, folder[0]).inputFiles()
    assert not [name for name in files if "sensor_readings" in name]
