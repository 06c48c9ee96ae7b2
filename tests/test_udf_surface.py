"""Caller-written functions give the same results as the native operators."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

import models
from eventflow.streaming.processors import RisingTemperature
from eventflow.operators import udf as U
from eventflow.plans import keyed, udfs
from support import duck, normalise


def test_running_reduce_equals_running_sum(spark, data_root):
    base = f"{data_root}/odd"
    native = Counter((r["seq"], r["key"], r["sum_value"]) for r in keyed.rolling_sum_job(spark, base).collect())
    python = Counter((r["seq"], r["key"], r["sum_value"]) for r in udfs.running_reduce_udf(spark, base).collect())
    assert native == python


def test_window_aggregate_equals_sql_average(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = duck(base).execute("""
        SELECT id, ts_ms - ts_ms % 15000 + 15000, avg(temperature) FROM sensor_readings
        WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2""").fetchall()
    assert normalise(udfs.window_aggregate_udf(spark, base).collect()) == normalise(want)


def test_fold_without_merge_runs_in_order(spark):
    df = spark.createDataFrame([(1, "a", 0, "x"), (2, "a", 10, "y"), (3, "a", 20, "z"),
                                (4, "b", 5, "q")], "seq long, id string, ts_ms long, v string")
    out = U.window_aggregate(df, "id", "ts_ms", 1000, "v", lambda: "", lambda a, v: a + v, None,
                             lambda a: a, "string").collect()
    assert sorted(tuple(r) for r in out) == [("a", 1000, "xyz"), ("b", 1000, "q")]


def test_window_apply_equals_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = duck(base).execute("""
        SELECT id, ts_ms - ts_ms % 5000 + 5000, min(temperature), max(temperature), count(*)
        FROM sensor_readings WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND NOT isnan(temperature)
        GROUP BY 1, 2""").fetchall()
    assert normalise(udfs.window_apply_udf(spark, base).collect()) == normalise(want)


def test_map_and_flat_map_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    squares = U.map_rows(df, lambda p: pd.DataFrame({"n": p["n"], "sq": p["n"] * p["n"]}),
                         "n long, sq long").collect()
    assert sorted(tuple(r) for r in squares) == [(1, 1), (2, 4), (3, 9)]
    letters = U.flat_map_rows(df, lambda r: [{"text": "a" * r["n"]}], "text string").collect()
    assert sorted(r["text"] for r in letters) == ["a", "aa", "aaa"]


def test_result_types_may_hold_commas(spark):
    rows = U.flat_map_rows(spark.range(3), lambda row: [{"id": row["id"], "pair": {"a": 1, "b": 2}}],
                           "id long, pair struct<a: int, b: int>")
    assert sorted((r.id, r.pair.a, r.pair.b) for r in rows.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 2)]


@pytest.mark.parametrize("chunk", [2, 5000])
def test_keyed_process_long_key_streams_in_chunks(spark, chunk):
    rows = [(i, "k", i * 100, float(i)) for i in range(1, chunk + 3)]
    df = spark.createDataFrame(rows, "seq long, id string, arrival_ms long, temperature double")
    out = U.keyed_process(df, "id", "seq", RisingTemperature(1000), "id string, alert_ms bigint",
                          time_col="arrival_ms").collect()
    want = models.rising_alerts([{"seq": s, "id": k, "arrival_ms": a, "temperature": t}
                                 for s, k, a, t in rows])
    assert sorted((r["id"], r["alert_ms"]) for r in out) == sorted(want)
