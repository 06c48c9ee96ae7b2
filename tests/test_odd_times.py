"""Single rows with impossible times change no other row's result.  All input is made up."""

from __future__ import annotations

from datetime import datetime
from eventflow.operators.temporal import gate_readings, readings_at_level


def messages(spark, device_times):
    rows = [(0, k, datetime(2025, 3, 3, 8, 5, 0), "key", f'{{"vin":"v1","sj":{sj}}}') for k, sj in enumerate(device_times)]
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, kafka_key string, value string")


def test_endless_switches_and_equal_arrivals(spark):
    """One switch lasts for ages; control rows apply before readings that arrive with them."""
    readings = spark.createDataFrame([(1, "a", 99), (2, "a", 100), (3, "a", 10**13), (4, "b", 205), (5, "b", 210), (6, None, 300)],
                                     "seq long, id string, arrival_ms long")
    switches = spark.createDataFrame([(1, "a", 100, 10**14), (2, "a", 150, 5), (3, "b", 200, 10), (4, "b", 202, 1),
                                      (5, "c", 1, (1 << 63) - 1), (6, None, 1, 5)],
                                     "seq long, id string, arrival_ms long, duration_ms long")
    assert {r.seq for r in gate_readings(readings, switches).collect()} == {2, 3, 4}
    smoke = spark.createDataFrame([(1, 100, "HIGH"), (2, 205, "High"), (3, 205, " low"), (4, 206, "?"), (5, 300, "high")],
                                  "seq long, arrival_ms long, level string")
    assert {r.seq for r in readings_at_level(readings, smoke).collect()} == {2, 3, 6}
