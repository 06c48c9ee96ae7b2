"""Jobs that run caller-written Python logic through the generic operators.

Each one states, in Python, logic that a native operator of this package also
computes, so the two can be checked against each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import udf as U
from eventflow.operators.windows import on_time_rows
from eventflow.plans.sensors import valid
from eventflow.streaming.processors import RisingTemperature, SwitchGate
from eventflow.sources.tables import read_table


def running_reduce_udf(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of value per key, written as a Python reduce function."""
    rows = read_table(spark, base, "keyed_values").where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    return U.running_reduce(rows, "key", "seq", "value", lambda a, b: a + b, "bigint") \
        .withColumnRenamed("value", "sum_value")


class _MeanAccumulator:
    """(sum, count) accumulator for a mean: mergeable, so partials combine before the shuffle."""

    @staticmethod
    def zero() -> tuple[float, int]:
        return 0.0, 0

    @staticmethod
    def add(acc: tuple[float, int], v: float) -> tuple[float, int]:
        return acc[0] + v, acc[1] + 1

    @staticmethod
    def merge(a: tuple[float, int], b: tuple[float, int]) -> tuple[float, int]:
        return a[0] + b[0], a[1] + b[1]

    @staticmethod
    def result(acc: tuple[float, int]) -> float:
        return acc[0] / acc[1]


def window_aggregate_udf(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor and 15-second window from a caller's accumulator."""
    acc = _MeanAccumulator
    out = U.window_aggregate(valid(spark, base), "id", "ts_ms", 15_000, "temperature",
                             acc.zero, acc.add, acc.merge, acc.result, "double")
    return out.withColumnRenamed("result", "avg_temp")


def _min_max_count(pdf: pd.DataFrame) -> dict:
    return {"id": pdf["id"].iloc[0], "window_end_ms": pdf["window_end_ms"].iloc[0],
            "min_temp": pdf["temperature"].min(), "max_temp": pdf["temperature"].max(),
            "readings": len(pdf)}


def window_apply_udf(spark: SparkSession, base: str) -> DataFrame:
    """Lowest, highest and count per sensor and 5-second window from a whole-window function."""
    rows = valid(spark, base).select("id", "ts_ms", "temperature")
    return U.window_apply(rows, "id", "ts_ms", 5000, _min_max_count,
                          "id string, window_end_ms bigint, min_temp double, max_temp double, "
                          "readings bigint")


def keyed_process_udf(spark: SparkSession, base: str) -> DataFrame:
    """Rising-temperature alerts written as a keyed process function with timers."""
    rows = valid(spark, base).select("id", "seq", "arrival_ms", "temperature")
    return U.keyed_process(rows, "id", "seq", RisingTemperature(1000), "id string, alert_ms bigint",
                           time_col="arrival_ms")


def co_process_udf(spark: SparkSession, base: str) -> DataFrame:
    """Switch-gated readings written as a co-process over switches and readings."""
    switches = read_table(spark, base, "filter_switches").select("seq", "arrival_ms", "id", "duration_ms")
    readings = valid(spark, base).select("seq", "arrival_ms", "id", "ts_ms", "temperature")
    return U.co_process(switches, readings, "id", ["arrival_ms", "input", "seq"], SwitchGate(),
                        "seq bigint, id string, ts_ms bigint, temperature double")


def _steadiness(pdf: pd.DataFrame) -> dict:
    values = pdf.sort_values("seq")["temperature"]
    return {"id": pdf["id"].iloc[0], "window_end_ms": pdf["window_end_ms"].iloc[0], "readings": len(pdf),
            "first_temp": values.iloc[0], "last_temp": values.iloc[-1], "travelled": float(values.diff().abs().sum())}


def window_steadiness(rows: DataFrame, size_ms: int = 15_000) -> DataFrame:
    """Per sensor and window: first and last temperature, and how far it moved in between in all."""
    return U.window_apply(rows.select("seq", "id", "ts_ms", "temperature"), "id", "ts_ms", size_ms, _steadiness,
                          "id string, window_end_ms bigint, readings bigint, first_temp double, last_temp double, travelled double")


def window_function_stream_udf(spark: SparkSession, base: str) -> DataFrame:
    """A caller's whole-window function on the windows of a live feed: on-time rows only, once per window.

    :func:`eventflow.streaming.windows.start_window_function` runs the same function on a stream.
    """
    return window_steadiness(on_time_rows(valid(spark, base), "ts_ms", 15_000, 5000))


WINDOW_FUNCTION_STREAM_UDF_SQL = """
WITH v AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
                  ts_ms - ((ts_ms % 15000) + 15000) % 15000 + 15000 AS window_end_ms
           FROM sensor_readings WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
d AS (SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY id, window_end_ms ORDER BY seq)) AS moved
      FROM v WHERE wm IS NULL OR window_end_ms - 1 > wm)
SELECT id, window_end_ms, count(*) AS readings, arg_min(temperature, seq) AS first_temp, arg_max(temperature, seq) AS last_temp,
       coalesce(sum(moved), 0) AS travelled
FROM d GROUP BY ALL
"""
