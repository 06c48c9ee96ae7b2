"""Small literal cases: the classic examples and the boundary of every rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import models
from eventflow.functions.text import SPACE_CHAR, java_split
from eventflow.operators import iteration as I
from eventflow.operators import running as R
from eventflow.operators import temporal as TP
from eventflow.operators import text as X
from eventflow.operators import transforms as T
from eventflow.operators import windows as W
from eventflow.operators.watermarks import is_behind_watermark, with_watermark

READINGS = "seq long, arrival_ms long, id string, ts_ms long, temperature double"


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_count_window_average(spark):
    vals = [3, 5, 7, 4, 2]
    one = spark.createDataFrame([(i, 1, v) for i, v in enumerate(vals)], "seq long, key long, value long")
    assert sorted((r["key"], r["avg"]) for r in R.count_window_average(one).collect()) == [(1, 4), (1, 5)]
    two = spark.createDataFrame([(i * 2 + k, k, v) for i, v in enumerate(vals) for k in (1, 2)],
                                "seq long, key long, value long")
    assert sorted((r["key"], r["avg"]) for r in R.count_window_average(two).collect()) == \
        [(1, 4), (1, 5), (2, 4), (2, 5)]
    neg = spark.createDataFrame([(1, 9, -3), (2, 9, -4)], "seq long, key long, value long")
    assert [r["avg"] for r in R.count_window_average(neg).collect()] == [-3]


def test_rolling_sum_keeps_first_other(spark):
    df = spark.createDataFrame([(1, 1, 2, 2), (2, 2, 3, 1), (3, 2, 2, 4), (4, 1, 5, 3), (5, 1, 2, 3)],
                               "seq long, key long, value long, other int")
    out = sorted((r["seq"], r["key"], r["sum_value"], r["other"]) for r in R.running_sum(df).collect())
    assert [o[1:] for o in out] == [(1, 2, 2), (2, 3, 1), (2, 5, 1), (1, 7, 2), (1, 9, 2)]


def test_running_concat(spark):
    df = spark.createDataFrame([(1, "en", ["tea"]), (2, "fr", ["vin"]), (3, "en", ["cake"]),
                                (4, "en", None), (5, "en", [None, "x"])], "seq long, key string, items array<string>")
    out = {r["seq"]: r["items_so_far"] for r in R.running_concat(df).collect()}
    assert out == {1: ["tea"], 2: ["vin"], 3: ["tea", "cake"], 4: ["tea", "cake"],
                   5: ["tea", "cake", None, "x"]}


def test_running_word_count_classic_line(spark):
    df = spark.createDataFrame([(1, "To be, or not to be,--that is the question:--")], "seq long, value string")
    out = sorted((r["pos"], r["word"], r["cnt"]) for r in X.running_word_count(df).collect())
    assert [(w, c) for _, w, c in out] == [("to", 1), ("be", 1), ("or", 1), ("not", 1), ("to", 2),
                                           ("be", 2), ("that", 1), ("is", 1), ("the", 1), ("question", 1)]


def test_words_split_non_ascii_and_keep_underscore(spark):
    df = spark.createDataFrame([(1, "Größe a_b don't 3.14 İ")], "seq long, value string")
    assert [r["word"] for r in X.word_occurrences(df).orderBy("pos").collect()] == \
        ["gr", "e", "a_b", "don", "t", "3", "14", "i"]


def test_java_split_on_space(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",)], "v string")
    out = [r[0] for r in df.select(java_split(F.col("v"), SPACE_CHAR)).collect()]
    assert out == [["a", "", "b"], ["", "a"], [""], []]


def test_filters_and_alarms(spark):
    df = readings(spark, [(1, 0, "s", 0, 24.99), (2, 0, "s", 0, 25.0), (3, 0, "s", 0, 31.99), (4, 0, "s", 0, 32.0)])
    assert [r["seq"] for r in T.filter_threshold(df).collect()] == [2, 3, 4]
    main, alarms = T.freezing_alarms(df)
    assert main.count() == 4
    assert [r["message"] for r in alarms.where("seq > 2").collect()] == ["Freezing Alarm for s"]


def test_window_average_celsius(spark):
    df = readings(spark, [(1, 0, "s", 0, 32.0), (2, 0, "s", 999, 212.0), (3, 0, "s", 1000, 50.0)])
    df = T.to_celsius(df)
    out = W.tumbling_aggregate(df, ["id"], "ts_ms", 1000, [F.avg("celsius").alias("c")], delay_ms=5000)
    assert sorted((r["window_end_ms"], round(r["c"], 9)) for r in out.collect()) == [(1000, 50.0), (2000, 10.0)]


def test_running_max_ties_take_later_row(spark):
    df = readings(spark, [(1, 0, "s", 1, 70.0), (2, 0, "s", 2, 60.0), (3, 0, "s", 3, 70.0)])
    out = sorted((r["seq"], r["max_ts_ms"], r["max_temperature"]) for r in R.running_max_row(df).collect())
    assert out == [(1, 1, 70.0), (2, 1, 70.0), (3, 3, 70.0)]


def test_fire_alert_boundaries(spark):
    smoke = spark.createDataFrame([(1, 10, "High"), (2, 30, " low ")], "seq long, arrival_ms long, level string")
    df = readings(spark, [(3, 5, "s", 5, 120.0), (4, 10, "s", 10, 101.0), (5, 20, "s", 20, 100.0),
                          (6, 30, "s", 30, 150.0)])
    assert [r["seq"] for r in TP.fire_alerts(df, smoke).collect()] == [4]
    # the last run is High and has no end: every later hot reading alerts
    still_high = spark.createDataFrame([(1, 10, "High"), (2, 30, "Unknown"), (7, 25, "HIGH")],
                                       "seq long, arrival_ms long, level string")
    assert sorted(r["seq"] for r in TP.fire_alerts(df, still_high).collect()) == [4, 6]
    empty = spark.createDataFrame([], "seq long, arrival_ms long, level string")
    assert TP.fire_alerts(df, empty).count() == 0


def test_gate_boundaries(spark):
    switches = spark.createDataFrame([(1, 100, "s", 100), (2, 120, "s", 10), (3, 190, "s", 50), (4, 0, "s", -5)],
                                     "seq long, arrival_ms long, id string, duration_ms long")
    df = readings(spark, [(10 + a, a, "s", a, 1.0) for a in (50, 100, 150, 239, 240)])
    assert sorted(r["arrival_ms"] for r in TP.gate_readings(df, switches).collect()) == [100, 150, 239]


def test_punctuated_watermark(spark):
    df = readings(spark, [(1, 0, "sensor_2", 100000, 1.0), (2, 0, "sensor_1", 70000, 1.0),
                          (3, 0, "sensor_2", 5000, 1.0), (4, 0, "sensor_1", 65000, 1.0), (5, 0, "x", 1, 1.0)])
    out = with_watermark(df, 60000, marker=F.col("id") == "sensor_1").orderBy("seq").collect()
    assert [r["wm_ms"] for r in out] == [None, None, 10000, 10000, 10000]


def test_three_lateness_rules(spark):
    ts = [1000, 12000, 7000, 6000, 14999, 9999, 19999, 3000]
    df = readings(spark, [(i + 1, 0, "k", t, 1.0) for i, t in enumerate(ts)])
    wm = with_watermark(df, 5000)
    late4 = [r["seq"] for r in wm.where(is_behind_watermark(F.col("ts_ms"), F.col("wm_ms"))).collect()]
    assert sorted(late4) == [4, 8]
    counts, late = W.late_side_split(df, "id", "ts_ms", 10_000, 5000)
    assert sorted((r["window_end_ms"], r["cnt"]) for r in counts.collect()) == [(10000, 3), (20000, 3)]
    assert sorted(r["seq"] for r in late.collect()) == [6, 8]
    updates = W.late_updates(df, "id", "ts_ms", 10_000, 5000, 5000).collect()
    assert sorted((r["window_end_ms"], r["cnt"], r["kind"]) for r in updates) == \
        [(10000, 3, "first"), (10000, 4, "update"), (20000, 3, "first")]


def test_early_firing_example(spark):
    df = readings(spark, [(i + 1, 0, "k", t, 1.0) for i, t in enumerate([100, 500, 1200, 4500, 30000])])
    result = W.early_counts(df, "id", "ts_ms", 30_000, 0).select("window_end_ms", "wm_ms", "cnt", "is_final")
    out = [tuple(r) for r in result.collect()]
    want = [(30000, 100, 1, False), (30000, 1200, 3, False), (30000, 4500, 4, False), (30000, 30000, 4, True),
            (60000, 30000, 1, False), (60000, None, 1, True)]
    assert sorted(out, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("rows, alerts", [
    ([(0, 10.0), (100, 11.0), (600, 11.0), (1200, 12.0), (1500, 9.0)], [1100]),
    ([(0, 1.0), (100, 2.0), (1100, 3.0)], [1100, 2100]),
    ([(0, 0.0), (100, 5.0)], []),
])
def test_rising_alert_cases(spark, rows, alerts):
    df = readings(spark, [(i + 1, a, "s", a, v) for i, (a, v) in enumerate(rows)])
    got = sorted(r["alert_ms"] for r in TP.rising_alerts(df).collect())
    assert got == alerts
    assert sorted(t for _, t in models.rising_alerts(
        [{"seq": i, "id": "s", "arrival_ms": a, "temperature": v} for i, (a, v) in enumerate(rows)])) == alerts


def test_countdown_and_general_loop_agree(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, -2)], "seq long, other int")
    feedback, exits = I.countdown(df)
    assert sorted(r["value"] for r in exits.collect()) == [-3, -1, 0, 0]
    assert sorted(r["value"] for r in feedback.collect()) == [1, 2]
    fb2, ex2 = I.iterate_rows(df.select("seq", F.col("other").cast("long").alias("other")), "other",
                              lambda v: v - 1, lambda v: v > 0)
    assert sorted(tuple(r) for r in fb2.collect()) == sorted(tuple(r) for r in feedback.select("seq", "round", "value").collect())
    assert sorted(tuple(r) for r in ex2.collect()) == sorted(tuple(r) for r in exits.select("seq", "round", "value").collect())
    big = spark.createDataFrame([(1, 500)], "seq long, other int")
    with pytest.raises(Exception):
        I.countdown(big)[1].collect()
    with pytest.raises(I.RoundLimitError):
        I.iterate_rows(big, "other", lambda v: v - 1, lambda v: v > 0, max_rounds=3)


def test_render_project_and_union(spark):
    counts = spark.createDataFrame([("to", 2)], "word string, cnt long")
    assert T.render_records(counts, "word_count").first()["line"] == "to : 2"
    assert T.render_records(counts, "pair").first()["line"] == "(to,2)"
    ev = spark.createDataFrame([("1", "2020-06-01 15:00:06", 1591023606000)], "name string, datetime string, ts_ms long")
    assert T.render_records(ev, "event_json").first()["line"] == \
        '{"name":"1","datetime":"2020-06-01 15:00:06","ts_ms":1591023606000}'
    df = readings(spark, [(1, 0, "s", 0, 1.0), (1, 0, "s", 0, 1.0)])
    assert T.project_readings(df, "id", "temperature").count() == 2
    assert T.union_inputs(df, df).count() == 4
