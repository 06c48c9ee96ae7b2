"""Large frames are dealt to more tasks as they grow, whatever their compressed size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.operators import gaps, ordered, running, temporal, udf
from eventflow.streaming.processors import SwitchGate

ROWS = 40_000


@pytest.fixture
def readings(spark, monkeypatch):
    """Made-up readings of three sensors, forty times as many as one task is given."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", ROWS // 40)
    return spark.range(ROWS).select(
        F.col("id").alias("seq"), (F.col("id") * 10).alias("arrival_ms"), F.concat(F.lit("s"), F.col("id") % 3).alias("id"),
        (F.col("id") * 10).alias("ts_ms"), (F.col("id") * 7 % 90).cast("double").alias("temperature"))


def tasks(df) -> int:
    """Partitions that adaptive planning leaves for the frame."""
    return df.rdd.getNumPartitions()


def test_gated_readings(spark, readings):
    switches = spark.createDataFrame([(0, 0, "s1", 5000)], "seq bigint, arrival_ms bigint, id string, duration_ms bigint")
    passed = temporal.gate_readings(readings, switches)
    assert tasks(passed) >= 40
    assert passed.count() == readings.where("id = 's1' AND arrival_ms < 5000").count()


def test_rising_alerts(readings):
    assert tasks(temporal.rising_alerts(readings)) >= 2


def test_running_lists(readings):
    lists = readings.select("seq", F.concat("id", F.floor(F.col("seq") / 10)).alias("key"), F.array("id").alias("items"))
    so_far = running.running_concat(lists)
    assert tasks(so_far) >= 4
    assert so_far.where("seq = 19").first()["items_so_far"] == ["s1"] * 4
    assert so_far.count() == ROWS


def test_spikes(readings):
    assert tasks(running.median_spikes(readings)) >= 40


def test_running_maxima(readings):
    assert tasks(running.running_max_row(readings)) >= 40


def test_silences(readings):
    quiet = gaps.silences(readings.select("id", "arrival_ms", F.lit(False).alias("reported")), None)
    assert tasks(quiet) >= 40
    assert quiet.count() == 0


def test_readings_at_level(spark, readings):
    smoke = spark.createDataFrame([(0, 100, "High"), (1, 200, "Low")], "seq bigint, arrival_ms bigint, level string")
    smoky = temporal.readings_at_level(readings, smoke)
    assert tasks(smoky) >= 40
    assert smoky.count() == 10


def test_frequent_key_of_a_callers_reduce(readings):
    rows = readings.select(F.lit("all").alias("id"), "seq", F.lit(1).cast("long").alias("n")).orderBy(F.rand(1))
    counted = udf.running_reduce(rows, "id", "seq", "n", lambda a, b: a + b, "bigint")
    assert tasks(counted) >= 40
    assert counted.count() == ROWS
    assert counted.where("n != seq + 1").count() == 0


def test_co_process(spark, readings):
    switches = spark.createDataFrame([(0, 0, "s1", 5000)], "seq bigint, arrival_ms bigint, id string, duration_ms bigint")
    passed = udf.co_process(switches, readings, "id", ["arrival_ms", "input", "seq"], SwitchGate(),
                            "seq bigint, id string, ts_ms bigint, temperature double")
    assert tasks(passed) >= 40
    assert passed.exceptAll(readings.where("id = 's1' AND arrival_ms < 5000")
                            .select("seq", "id", "ts_ms", "temperature")).count() == 0
    assert passed.count() == readings.where("id = 's1' AND arrival_ms < 5000").count()
