"""Jobs joining readings with control streams, and processing-time alerts.

* fire alerts: readings above 100 °F while the shared smoke level is High;
* switch gating: a sensor's readings pass while one of its filter switches is open;
* rising alerts: a sensor rose and no fall arrived within one second.

All order by arrival time (``arrival_ms``), control rows first on a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import window_end
from eventflow.operators import temporal as TP
from eventflow.plans.sensors import VALID_READING_FILTER, valid
from eventflow.sources.tables import read_table

READING_COLS = ["seq", "id", "ts_ms", "temperature"]


def smoke_level_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Runs of constant smoke level, by arrival time."""
    return TP.level_intervals(read_table(spark, base, "smoke_levels"))


SMOKE_LEVEL_INTERVALS_SQL = """
WITH c AS (
  SELECT seq, arrival_ms,
         CASE lower(trim(level)) WHEN 'high' THEN 'High' WHEN 'low' THEN 'Low' END AS level
  FROM smoke_levels WHERE lower(trim(level)) IN ('high', 'low')),
p AS (SELECT *, lag(level) OVER (ORDER BY arrival_ms, seq) AS prev FROM c),
s AS (SELECT * FROM p WHERE prev IS NULL OR prev <> level)
SELECT level, arrival_ms AS start_ms, lead(arrival_ms) OVER (ORDER BY arrival_ms, seq) AS end_ms
FROM s
"""


def fire_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Readings above 100 °F that arrive while the shared smoke level is High."""
    alerts = TP.fire_alerts(valid(spark, base), read_table(spark, base, "smoke_levels"))
    return alerts.select(*READING_COLS, "message")


FIRE_ALERT_JOB_SQL = f"""
WITH c AS (
  SELECT seq, arrival_ms, lower(trim(level)) AS level FROM smoke_levels
  WHERE lower(trim(level)) IN ('high', 'low')),
u AS (
  SELECT arrival_ms, 0 AS kind, seq, level, NULL::VARCHAR AS id, NULL::BIGINT AS ts_ms,
         NULL::DOUBLE AS temperature FROM c
  UNION ALL
  SELECT arrival_ms, 1, seq, NULL, id, ts_ms, temperature FROM sensor_readings WHERE {VALID_READING_FILTER}),
l AS (
  SELECT *, last_value(level IGNORE NULLS) OVER (
              ORDER BY arrival_ms, kind, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lvl
  FROM u)
SELECT seq, id, ts_ms, temperature, 'Risk of fire!' AS message FROM l
WHERE kind = 1 AND lvl = 'high' AND temperature > 100
"""


def fire_alerts_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Fire alerts per sensor and one-minute event-time window, with the top temperature."""
    alerts = fire_alert_job(spark, base)
    return alerts.groupBy("id", window_end(F.col("ts_ms"), 60_000).alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("temperature").alias("max_temperature"))


FIRE_ALERTS_PER_MINUTE_SQL = f"""
WITH a AS ({FIRE_ALERT_JOB_SQL})
SELECT id, ts_ms - (((ts_ms % 60000) + 60000) % 60000) + 60000 AS window_end_ms,
       count(*) AS alerts, max(temperature) AS max_temperature
FROM a GROUP BY ALL
"""


def switch_open_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the merged arrival-time intervals in which its filter gate is open."""
    return TP.merged_open_intervals(read_table(spark, base, "filter_switches")) \
        .select("id", "open_ms", "close_ms", "switches")


SWITCH_OPEN_INTERVALS_SQL = """
WITH o AS (
  SELECT id, seq, arrival_ms AS open_ms, arrival_ms + duration_ms AS close_ms
  FROM filter_switches WHERE id IS NOT NULL AND duration_ms > 0),
r AS (
  SELECT *, max(close_ms) OVER (PARTITION BY id ORDER BY open_ms, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM o),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR open_ms > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY open_ms, seq) AS island FROM r)
SELECT id, min(open_ms) AS open_ms, max(close_ms) AS close_ms, count(*) AS switches
FROM g GROUP BY id, island
"""


def switch_gated_readings_job(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrive while a filter switch holds their sensor's gate open."""
    return TP.gate_readings(valid(spark, base), read_table(spark, base, "filter_switches")) \
        .select(*READING_COLS)


SWITCH_GATED_READINGS_JOB_SQL = """
SELECT r.seq, r.id, r.ts_ms, r.temperature FROM sensor_readings r
WHERE r.id IS NOT NULL AND r.ts_ms IS NOT NULL AND r.temperature IS NOT NULL
  AND NOT isnan(r.temperature)
  AND EXISTS (SELECT 1 FROM filter_switches s
              WHERE s.id = r.id AND s.duration_ms > 0 AND s.arrival_ms <= r.arrival_ms
                AND r.arrival_ms < s.arrival_ms + s.duration_ms)
"""


def gated_window_average(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature of gated readings per sensor and 15-second window."""
    gated = switch_gated_readings_job(spark, base)
    return gated.groupBy("id", window_end(F.col("ts_ms"), 15_000).alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temp"))


GATED_WINDOW_AVERAGE_SQL = f"""
WITH g AS ({SWITCH_GATED_READINGS_JOB_SQL})
SELECT id, ts_ms - (((ts_ms % 15000) + 15000) % 15000) + 15000 AS window_end_ms,
       count(*) AS readings, avg(temperature) AS avg_temp
FROM g GROUP BY ALL
"""


def rising_temperature_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Alerts when a sensor rose and no fall arrived within one second."""
    alerts = TP.rising_alerts(valid(spark, base), hold_ms=1000)
    return alerts.select("id", "alert_ms", TP.rising_message(F.col("id")).alias("message"))


def rising_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: rising-temperature alerts and the time of the last one."""
    alerts = TP.rising_alerts(valid(spark, base), hold_ms=1000)
    return alerts.groupBy("id").agg(F.count(F.lit(1)).alias("alerts"),
                                    F.max("alert_ms").alias("last_alert_ms"))


def smoke_exposure_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and arrival hour: readings, and readings taken while smoke was High."""
    rows = valid(spark, base)
    hour = window_end(F.col("arrival_ms"), 3_600_000).alias("hour_end_ms")
    totals = rows.groupBy("id", hour).agg(F.count(F.lit(1)).alias("readings"))
    high = TP.readings_at_level(rows, read_table(spark, base, "smoke_levels"), "High") \
        .groupBy("id", hour).agg(F.count(F.lit(1)).alias("readings_high"))
    return totals.join(high, ["id", "hour_end_ms"], "left").select(
        "id", "hour_end_ms", "readings", F.coalesce("readings_high", F.lit(0)).alias("readings_high"))


SMOKE_EXPOSURE_PER_SENSOR_SQL = f"""
WITH c AS (
  SELECT seq, arrival_ms, lower(trim(level)) AS level FROM smoke_levels
  WHERE lower(trim(level)) IN ('high', 'low')),
u AS (
  SELECT arrival_ms, 0 AS kind, seq, level, NULL::VARCHAR AS id FROM c
  UNION ALL
  SELECT arrival_ms, 1, seq, NULL, id FROM sensor_readings WHERE {VALID_READING_FILTER}),
l AS (
  SELECT *, last_value(level IGNORE NULLS) OVER (
              ORDER BY arrival_ms, kind, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lvl
  FROM u)
SELECT id, arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000) + 3600000 AS hour_end_ms,
       count(*) AS readings, count(*) FILTER (WHERE lvl = 'high') AS readings_high
FROM l WHERE kind = 1 GROUP BY 1, 2
"""


def switch_utilisation(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: merged open intervals, total open time and readings its gate let through."""
    intervals = TP.merged_open_intervals(read_table(spark, base, "filter_switches"))
    opened = intervals.groupBy("id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum(F.col("close_ms") - F.col("open_ms")).alias("open_ms_total"),
        F.sum("switches").alias("switches"))
    passed = switch_gated_readings_job(spark, base).groupBy("id").agg(
        F.count(F.lit(1)).alias("passing_readings"))
    return opened.join(passed, "id", "left").select(
        "id", "intervals", "switches", "open_ms_total",
        F.coalesce("passing_readings", F.lit(0)).alias("passing_readings"))


SWITCH_UTILISATION_SQL = f"""
WITH m AS ({SWITCH_OPEN_INTERVALS_SQL}),
o AS (SELECT id, count(*) AS intervals, sum(switches) AS switches,
             sum(close_ms - open_ms) AS open_ms_total FROM m GROUP BY id),
p AS (SELECT id, count(*) AS passing_readings FROM ({SWITCH_GATED_READINGS_JOB_SQL}) GROUP BY id)
SELECT o.id, intervals, switches, open_ms_total, coalesce(passing_readings, 0) AS passing_readings
FROM o LEFT JOIN p USING (id)
"""
