"""What is read from vehicle messages, and how often.  All messages are made up for the tests."""

from __future__ import annotations

import pytest

from eventflow.operators import vehicles as V

VALUES = [
    '{"vin":"a","sj":1000,"soc":50,"speed":36,"fdjgzzs":1}',
    '{"vin":"a","sj":"2000","soc":"50","speed":7.5,"fdjgzzs":"1.9"}',
    '{"vin":"a","sj":3000,"speed":-1,"qtgzzs":"3d"}',
    '{"vin":"a","sj":4000,"speed":null,"qtgzzs":0.5}',
    '{"vin":"a","sj":5000,"qtgzzs":2,"speed":0}',
    # Not messages of a vehicle with a device time.
    None, "", "null", "[]", '[{"vin":"a","sj":1}]', '{"vin":"a"', '{"vin":"","sj":1}', '{"vin":null,"sj":1}',
    '{"vin":7,"sj":1}', '{"vin":"a","sj":1.5}', '{"vin":"a","sj":null}', '{"vin":"a","sj":"x"}', '{"sj":1}',
]
READ = [("a", 1000, 50.0, 36.0, True), ("a", 2000, None, 7.5, True), ("a", 3000, None, -1.0, False),
        ("a", 4000, None, None, False), ("a", 5000, None, 0.0, True)]


@pytest.fixture
def records(spark):
    """Every message twice, as a broker may deliver it."""
    rows = [(0, place, value) for place, value in enumerate(VALUES)]
    return spark.createDataFrame(rows * 2, "kafka_partition int, kafka_offset bigint, value string")


def test_fields_of_messages(records):
    found = V.vehicle_messages(records).orderBy("sj").collect()
    assert [tuple(row) for row in found] == [(0, place, *fields) for place, fields in enumerate(READ) for _ in range(2)]


def test_each_value_is_parsed_once(records):
    plan = V.vehicle_messages(records).where("speed >= 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_streaks_of_repeated_messages(records):
    streaks = V.fault_streaks(V.vehicle_messages(records))
    assert {tuple(row) for row in streaks.collect()} == {("a", 1000, 2000, 2, 0, 0), ("a", 5000, 5000, 1, 0, 4)}


def test_streaks_parse_no_message_again(records):
    plan = V.fault_streaks(V.vehicle_messages(records))._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" not in plan


def test_distance_from_repeated_messages(records):
    """The speed of 36 km/h holds for a second, and 7.5 km/h for the three up to the next speed."""
    [hour] = V.driven_hours(V.vehicle_messages(records)).collect()
    assert tuple(hour)[:3] == ("a", 0, 4000)
    assert hour.km == pytest.approx(0.01 + 7.5 * 3 / 3600)


def test_distance_parses_no_message_again(records):
    plan = V.driven_hours(V.vehicle_messages(records))._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" not in plan
