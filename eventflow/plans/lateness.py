"""Event-time jobs over sensor readings: windows under a watermark, late data, audits.

Every job reads the recorded stream in ``seq`` order: a row sees the watermark
``max(ts_ms of earlier valid rows, all sensors) - delay`` (null for the first row),
which is what a streaming job with that watermark computes when it reads the table
one row per micro-batch.  The end of input closes every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.readings import fahrenheit_to_celsius
from eventflow.operators import windows as W
from eventflow.operators.watermarks import (is_behind_watermark, window_closed,
                                            with_max_event_time, with_watermark)
from eventflow.plans.sensors import VALID_READING_FILTER, readings, valid
from eventflow.session import reuse_table

DELAY_MS = 5000


def _wm_sql(delay_ms: int, where: str = VALID_READING_FILTER) -> str:
    return f"""
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - {delay_ms} AS wm
    FROM sensor_readings WHERE {where}"""


def _end_sql(size_ms: int) -> str:
    return f"(ts_ms - (((ts_ms % {size_ms}) + {size_ms}) % {size_ms}) + {size_ms})"


def _closed_window_sql(size_ms: int, agg: str, delay_ms: int = DELAY_MS) -> str:
    return f"""
WITH r AS ({_wm_sql(delay_ms)}), w AS (SELECT *, {_end_sql(size_ms)} AS window_end_ms FROM r)
SELECT id, window_end_ms, {agg} FROM w
WHERE wm IS NULL OR window_end_ms - 1 > wm
GROUP BY id, window_end_ms
"""


def sensor_window_average_job(spark: SparkSession, base: str, size_ms: int = 1000,
                              delay_ms: int = DELAY_MS) -> DataFrame:
    """Mean temperature in Celsius per sensor and one-second window, late rows left out."""
    rows = valid(spark, base).withColumn("celsius", fahrenheit_to_celsius(F.col("temperature")))
    return W.tumbling_aggregate(rows, ["id"], "ts_ms", size_ms,
                                [F.avg("celsius").alias("avg_celsius")], delay_ms=delay_ms)


SENSOR_WINDOW_AVERAGE_JOB_SQL = _closed_window_sql(
    1000, "avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS avg_celsius")


def window_min_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    """Lowest temperature per sensor and 15-second window under a 5 s watermark."""
    return W.tumbling_aggregate(valid(spark, base), ["id"], "ts_ms", 15_000,
                                [F.min("temperature").alias("min_temp")], delay_ms=DELAY_MS)


WINDOW_MIN_TEMPERATURE_JOB_SQL = _closed_window_sql(15_000, "min(temperature) AS min_temp")


def window_avg_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor and 15-second window under a 5 s watermark."""
    return W.tumbling_aggregate(valid(spark, base), ["id"], "ts_ms", 15_000,
                                [F.avg("temperature").alias("avg_temp")], delay_ms=DELAY_MS)


WINDOW_AVG_TEMPERATURE_JOB_SQL = _closed_window_sql(15_000, "avg(temperature) AS avg_temp")


def window_min_max_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest temperature per sensor and 5-second window under a 5 s watermark."""
    return W.tumbling_aggregate(valid(spark, base), ["id"], "ts_ms", 5000,
                                [F.min("temperature").alias("min_temp"),
                                 F.max("temperature").alias("max_temp")], delay_ms=DELAY_MS)


WINDOW_MIN_MAX_TEMPERATURE_JOB_SQL = _closed_window_sql(
    5000, "min(temperature) AS min_temp, max(temperature) AS max_temp")


def custom_window_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Final reading count per sensor and 30-second window under a 5 s watermark."""
    return W.tumbling_aggregate(valid(spark, base), ["id"], "ts_ms", 30_000,
                                [F.count(F.lit(1)).alias("cnt")], delay_ms=DELAY_MS)


CUSTOM_WINDOW_COUNT_JOB_SQL = _closed_window_sql(30_000, "count(*) AS cnt")


def window_count_late_side_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts of on-time rows per sensor and 10-second window, plus the late rows."""
    counts, late = W.late_side_split(valid(spark, base), "id", "ts_ms", 10_000, DELAY_MS)
    return counts.select(F.lit("count").alias("output"), "id", "window_end_ms", "cnt",
                         F.lit(None).cast("bigint").alias("seq")) \
        .unionByName(late.select(F.lit("late").alias("output"), "id", "window_end_ms",
                                 F.lit(None).cast("bigint").alias("cnt"), "seq"))


WINDOW_COUNT_LATE_SIDE_JOB_SQL = f"""
WITH r AS ({_wm_sql(DELAY_MS)}),
w AS (SELECT *, {_end_sql(10_000)} AS window_end_ms FROM r),
t AS (SELECT *, coalesce(window_end_ms - 1 <= wm, false) AS is_late FROM w)
SELECT 'count' AS output, id, window_end_ms, count(*) AS cnt, NULL::BIGINT AS seq
FROM t WHERE NOT is_late GROUP BY id, window_end_ms
UNION ALL
SELECT 'late', id, window_end_ms, NULL::BIGINT, seq FROM t WHERE is_late
"""


def window_count_late_update_job(spark: SparkSession, base: str,
                                 lateness_ms: int = 5000) -> DataFrame:
    """First count per 10-second window when it closes, then one update per late row within the lateness."""
    return W.late_updates(valid(spark, base), "id", "ts_ms", 10_000, DELAY_MS, lateness_ms)


WINDOW_COUNT_LATE_UPDATE_JOB_SQL = f"""
WITH r AS ({_wm_sql(DELAY_MS)}),
w AS (SELECT *, {_end_sql(10_000)} AS window_end_ms FROM r),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < window_end_ms - 1 + 5000),
o AS (SELECT id, window_end_ms, count(*) AS n FROM k
      WHERE wm IS NULL OR wm < window_end_ms - 1 GROUP BY id, window_end_ms),
l AS (SELECT k.id, k.window_end_ms, coalesce(o.n, 0) AS base,
             row_number() OVER (PARTITION BY k.id, k.window_end_ms ORDER BY k.seq) AS rk
      FROM k LEFT JOIN o ON k.id = o.id AND k.window_end_ms = o.window_end_ms
      WHERE k.wm >= k.window_end_ms - 1)
SELECT id, window_end_ms, n AS cnt, 'first' AS kind FROM o
UNION ALL
SELECT id, window_end_ms, base + rk, CASE WHEN base = 0 AND rk = 1 THEN 'first' ELSE 'update' END
FROM l
"""


def early_window_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Early cumulative counts once per watermark second, then a final count, per window."""
    return W.early_counts(valid(spark, base), "id", "ts_ms", 30_000, DELAY_MS, every_ms=1000) \
        .select("id", "window_end_ms", "wm_ms", "cnt", "is_final")


def late_reading_split_job(spark: SparkSession, base: str) -> DataFrame:
    """Every valid reading with the watermark it saw and whether it is behind it."""
    rows = with_watermark(valid(spark, base), DELAY_MS)
    return rows.select("seq", "id", "ts_ms", "temperature", "wm_ms",
                       is_behind_watermark(F.col("ts_ms"), F.col("wm_ms")).alias("is_late"))


LATE_READING_SPLIT_JOB_SQL = f"""
WITH r AS ({_wm_sql(DELAY_MS)})
SELECT seq, id, ts_ms, temperature, wm AS wm_ms, coalesce(ts_ms < wm, false) AS is_late FROM r
"""


def write_late_split(spark: SparkSession, base: str, on_time_path: str, late_path: str) -> None:
    """Batch form of the routing job: on-time rows to one table, late rows with a notice."""
    rows = late_reading_split_job(spark, base)
    rows.where(~F.col("is_late")).drop("is_late").write.mode("overwrite").parquet(on_time_path)
    rows.where(F.col("is_late")).drop("is_late").withColumn(
        "message", F.concat(F.lit("*** late reading *** "), F.col("id"))) \
        .write.mode("overwrite").parquet(late_path)


def late_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor window: readings that arrived after it closed and the largest delay behind the watermark."""
    rows = with_watermark(W.with_window_end(valid(spark, base), "ts_ms", 10_000), DELAY_MS)
    late = rows.where(window_closed(F.col("window_end_ms"), F.col("wm_ms")))
    return late.groupBy("id", "window_end_ms").agg(
        F.count(F.lit(1)).alias("late"), F.max(F.col("wm_ms") - F.col("ts_ms")).alias("max_delay_ms"))


LATE_COUNTS_PER_WINDOW_SQL = f"""
WITH r AS ({_wm_sql(DELAY_MS)}), w AS (SELECT *, {_end_sql(10_000)} AS window_end_ms FROM r)
SELECT id, window_end_ms, count(*) AS late, max(wm - ts_ms) AS max_delay_ms
FROM w WHERE window_end_ms - 1 <= wm GROUP BY id, window_end_ms
"""


def late_rows_by_delay(spark: SparkSession, base: str,
                       delays: tuple[int, ...] = (0, 5000, 60_000)) -> DataFrame:
    """For each watermark delay, readings, readings behind the watermark, sensors affected."""
    rows = with_max_event_time(valid(spark, base).select("seq", "id", "ts_ms"))
    per_delay = F.explode(F.array(*[F.lit(d).cast("bigint") for d in delays])).alias("delay_ms")
    rows = rows.select("id", "ts_ms", "max_ts_before", per_delay)
    rows = rows.withColumn("late", is_behind_watermark(
        F.col("ts_ms"), F.col("max_ts_before") - F.col("delay_ms")))
    return rows.groupBy("delay_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late"),
        F.count_distinct(F.when(F.col("late"), F.col("id"))).alias("late_sensors"))


LATE_ROWS_BY_DELAY_SQL = f"""
WITH r AS ({_wm_sql(0)}), d AS (SELECT unnest([0, 5000, 60000])::BIGINT AS delay_ms)
SELECT delay_ms, count(*) AS readings,
       count(*) FILTER (WHERE ts_ms < wm - delay_ms) AS late,
       count(DISTINCT id) FILTER (WHERE ts_ms < wm - delay_ms) AS late_sensors
FROM r, d GROUP BY delay_ms
"""


def periodic_watermark_audit(spark: SparkSession, base: str, delay_ms: int = 60_000) -> DataFrame:
    """The bounded-delay (60 s) watermark each valid reading sees."""
    return with_watermark(valid(spark, base), delay_ms).select("seq", "id", "ts_ms", "wm_ms")


PERIODIC_WATERMARK_AUDIT_SQL = f"WITH r AS ({_wm_sql(60_000)}) SELECT seq, id, ts_ms, wm AS wm_ms FROM r"


def punctuated_watermark_audit(spark: SparkSession, base: str, marker_id: str = "sensor_1",
                               delay_ms: int = 60_000) -> DataFrame:
    """Watermark advanced only by the marker sensor's readings (a punctuated watermark)."""
    rows = with_watermark(valid(spark, base), delay_ms, marker=F.col("id") == F.lit(marker_id))
    return rows.select("seq", "id", "ts_ms", "wm_ms")


PUNCTUATED_WATERMARK_AUDIT_SQL = f"""
SELECT seq, id, ts_ms,
       max(CASE WHEN id = 'sensor_1' THEN ts_ms END)
         OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS wm_ms
FROM sensor_readings WHERE {VALID_READING_FILTER}
"""


def sensor_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor id: rows, invalid rows, redelivered readings and readings behind the watermark."""
    raw = readings(spark, base).where(F.col("id").isNotNull())
    good = valid(spark, base)
    late = with_watermark(good.select("seq", "id", "ts_ms"), DELAY_MS) \
        .where(is_behind_watermark(F.col("ts_ms"), F.col("wm_ms"))) \
        .groupBy("id").agg(F.count(F.lit(1)).alias("late"))
    repeats = good.groupBy("id", "ts_ms", "temperature").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("id").agg(F.sum(F.col("n") - 1).alias("repeats"))
    totals = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts_ms").isNull() | F.col("temperature").isNull()
                       | F.isnan("temperature"), F.lit(1))).alias("invalid"))
    return totals.join(repeats, "id", "left").join(late, "id", "left").select(
        "id", "rows", "invalid", F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"))


SENSOR_QUALITY_REPORT_SQL = f"""
WITH r AS ({_wm_sql(DELAY_MS)}),
late AS (SELECT id, count(*) AS late FROM r WHERE ts_ms < wm GROUP BY id),
rep AS (SELECT id, sum(n - 1) AS repeats FROM
          (SELECT id, ts_ms, temperature, count(*) AS n FROM sensor_readings WHERE {VALID_READING_FILTER}
           GROUP BY ALL) GROUP BY id),
tot AS (SELECT id, count(*) AS rows,
               count(*) FILTER (WHERE ts_ms IS NULL OR temperature IS NULL OR isnan(temperature))
                 AS invalid
        FROM sensor_readings WHERE id IS NOT NULL GROUP BY id)
SELECT tot.id, rows, invalid, coalesce(repeats, 0)::BIGINT AS repeats,
       coalesce(late, 0)::BIGINT AS late
FROM tot LEFT JOIN rep USING (id) LEFT JOIN late USING (id)
"""


MARKER_DELAY_MS = 60_000
MARKER_WINDOW_MS = 15_000
MARKER_ID = "sensor_1"


def marker_window_average_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor and 15-second window when only the marker sensor advances the clock.

    ``closed_by_seq`` is the marker reading that closed the window, null if the end of input did.
    """
    rows = valid(spark, base)
    marker = F.col("id") == MARKER_ID
    seen = with_watermark(W.with_window_end(rows, "ts_ms", MARKER_WINDOW_MS), MARKER_DELAY_MS, marker=marker)
    windows = reuse_table(seen.where(~window_closed(F.col(W.END), F.col("wm_ms"))).groupBy("id", W.END).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temp")), "marker_windows")
    # The times at which windows close cut each window in two at most.  Markers in the same part close
    # the same windows, so the first of them stands for all.
    part = F.pmod("ts_ms", F.lit(MARKER_WINDOW_MS)) >= (MARKER_DELAY_MS - 1) % MARKER_WINDOW_MS
    markers = W.with_window_end(rows.where(marker), "ts_ms", MARKER_WINDOW_MS).groupBy(W.END, part.alias("part")).agg(
        F.min("seq").alias("seq"), F.min_by("ts_ms", "seq").alias("ts_ms"))
    closers = W.first_row_reaching(reuse_table(markers.select("seq", "ts_ms"), "first_markers"), windows.select(W.END).distinct(),
                                   F.col(W.END) - 1 + MARKER_DELAY_MS, "seq", "ts_ms")
    return windows.join(closers, W.END, "left").select(
        "id", W.END, "readings", "avg_temp", F.col("final_seq").alias("closed_by_seq"))


MARKER_WINDOW_AVERAGE_JOB_SQL = f"""
WITH v AS (SELECT * FROM sensor_readings WHERE {VALID_READING_FILTER}),
r AS (SELECT *, {_end_sql(15_000)} AS window_end_ms, max(CASE WHEN id = '{MARKER_ID}' THEN ts_ms END)
             OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {MARKER_DELAY_MS} AS wm FROM v),
w AS (SELECT id, window_end_ms, count(*) AS readings, avg(temperature) AS avg_temp FROM r
      WHERE wm IS NULL OR window_end_ms - 1 > wm GROUP BY ALL)
SELECT id, window_end_ms, readings, avg_temp,
       (SELECT min(seq) FROM v WHERE v.id = '{MARKER_ID}' AND v.ts_ms - {MARKER_DELAY_MS} >= w.window_end_ms - 1) AS closed_by_seq
FROM w
"""


def window_average_correction_job(spark: SparkSession, base: str) -> DataFrame:
    """Corrected one-second sensor averages for the windows that late readings missed.

    One row per window with late readings: the average published without them (null if the
    window was never published) and the average of all its readings.
    """
    rows = valid(spark, base).withColumn("celsius", fahrenheit_to_celsius(F.col("temperature")))
    seen = with_watermark(W.with_window_end(rows, "ts_ms", 1000), DELAY_MS)
    late = window_closed(F.col(W.END), F.col("wm_ms"))
    return seen.groupBy("id", W.END).agg(
        F.count_if(late).alias("late_readings"), F.avg(F.when(~late, F.col("celsius"))).alias("published_avg"),
        F.avg("celsius").alias("corrected_avg")).where("late_readings > 0")


WINDOW_AVERAGE_CORRECTION_JOB_SQL = f"""
WITH r AS ({_wm_sql(DELAY_MS)}),
w AS (SELECT *, {_end_sql(1000)} AS window_end_ms, (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS c FROM r)
SELECT id, window_end_ms, count(*) FILTER (window_end_ms - 1 <= wm) AS late_readings,
       avg(c) FILTER (wm IS NULL OR window_end_ms - 1 > wm) AS published_avg, avg(c) AS corrected_avg
FROM w GROUP BY id, window_end_ms HAVING late_readings > 0
"""
