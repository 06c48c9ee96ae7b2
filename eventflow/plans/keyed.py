"""Running per-key jobs over keyed numbers, keyed lists and sensor readings.

One output row per input row, in arrival (``seq``) order per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import running as R
from eventflow.plans.sensors import VALID_READING_FILTER, valid
from eventflow.sources.tables import read_table


def rolling_sum_job(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of value per key, carrying the key's first `other`."""
    rows = read_table(spark, base, "keyed_values")
    return R.running_sum(rows).select("seq", "key", "sum_value", "other")


ROLLING_SUM_JOB_SQL = """
WITH k AS (SELECT * FROM keyed_values WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT seq, key, sum(value) OVER (PARTITION BY key ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_value,
       first_value(other) OVER (PARTITION BY key ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS other
FROM k
"""


def running_max_reading_job(spark: SparkSession, base: str) -> DataFrame:
    """For every reading, its sensor's hottest reading so far (later wins ties)."""
    rows = R.running_max_row(valid(spark, base), key="id", value="temperature", order="seq",
                             fields=("ts_ms",))
    return rows.select("seq", "id", "max_seq", F.col("max_ts_ms").alias("ts_ms"),
                       F.col("max_temperature").alias("temperature"))


RUNNING_MAX_READING_JOB_SQL = f"""
WITH v AS (SELECT * FROM sensor_readings WHERE {VALID_READING_FILTER}),
m AS (
  SELECT seq, id, max({{'t': temperature, 's': seq, 'ts': ts_ms}}) OVER (
           PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM v)
SELECT seq, id, b.s AS max_seq, b.ts AS ts_ms, b.t AS temperature FROM m
"""


def rolling_list_concat_job(spark: SparkSession, base: str) -> DataFrame:
    """Per key, the concatenation of its lists so far, one row per input row."""
    rows = read_table(spark, base, "tag_lists")
    return R.running_concat(rows).select("seq", "key", "items_so_far")


ROLLING_LIST_CONCAT_JOB_SQL = """
SELECT seq, key,
       flatten(list(coalesce(items, []::VARCHAR[])) OVER (
         PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         AS items_so_far
FROM tag_lists WHERE key IS NOT NULL
"""


def count_window_average_job(spark: SparkSession, base: str) -> DataFrame:
    """Integer mean of each consecutive pair of values per key."""
    rows = read_table(spark, base, "keyed_values")
    return R.count_window_average(rows, n=2).select("key", "seq", "avg")


COUNT_WINDOW_AVERAGE_JOB_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn,
         lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev
  FROM keyed_values WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT key, seq, trunc((prev + value)::HUGEINT / 2)::BIGINT AS avg FROM k WHERE rn % 2 = 0
"""
