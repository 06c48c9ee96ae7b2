"""Jobs over sensor readings that need no arrival order: validation, filters, alarms.

Each job takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import window_end
from eventflow.operators import transforms as T
from eventflow.operators.gaps import silences
from eventflow.operators.running import median_spikes
from eventflow.sources.tables import read_table

VALID_READING_FILTER = ("id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL "
             "AND NOT isnan(temperature)")


def readings(spark: SparkSession, base: str) -> DataFrame:
    """The raw sensor readings table."""
    return read_table(spark, base, "sensor_readings")


def valid(spark: SparkSession, base: str) -> DataFrame:
    """Readings with an id, an event time and a real temperature."""
    return T.valid_readings(readings(spark, base))


def readings_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Status and first broken rule of every reading (see :func:`write_quarantine`)."""
    return T.validation_report(readings(spark, base))


READINGS_QUARANTINE_SQL = """
SELECT seq,
       CASE WHEN id IS NULL OR ts_ms IS NULL OR temperature IS NULL OR isnan(temperature)
            THEN 'rejected' ELSE 'valid' END AS status,
       CASE WHEN id IS NULL THEN 'null_id' WHEN ts_ms IS NULL THEN 'null_ts'
            WHEN temperature IS NULL THEN 'null_temperature'
            WHEN isnan(temperature) THEN 'nan_temperature' END AS reason
FROM sensor_readings
"""


def write_quarantine(spark: SparkSession, base: str, clean_path: str, quarantine_path: str) -> None:
    """Write valid readings unchanged to one table and rejected ones, with reason, to another."""
    clean, quarantine = T.quarantine_split(readings(spark, base))
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def celsius_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every valid reading converted from Fahrenheit to Celsius."""
    return T.to_celsius(valid(spark, base)).select("seq", "id", "ts_ms", "celsius")


CELSIUS_READINGS_SQL = f"""
SELECT seq, id, ts_ms, (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS celsius
FROM sensor_readings WHERE {VALID_READING_FILTER}
"""


def filter_warm_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings at or above 25 °F, unchanged."""
    return T.filter_threshold(valid(spark, base), minimum=25.0) \
        .select("seq", "id", "ts_ms", "temperature")


FILTER_WARM_READINGS_SQL = f"""
SELECT seq, id, ts_ms, temperature FROM sensor_readings
WHERE {VALID_READING_FILTER} AND temperature >= 25.0
"""


def project_reading_ids(spark: SparkSession, base: str) -> DataFrame:
    """Sensor id and temperature of every valid reading, duplicates kept."""
    return valid(spark, base).select("seq", "id", "temperature")


PROJECT_READING_IDS_SQL = f"SELECT seq, id, temperature FROM sensor_readings WHERE {VALID_READING_FILTER}"


def split_sensor_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's id split at underscores, one row per piece."""
    return T.split_ids(readings(spark, base))


SPLIT_SENSOR_IDS_SQL = """
WITH t AS (
  SELECT seq,
         CASE WHEN id = '' THEN ['']
              WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS toks
  FROM sensor_readings WHERE id IS NOT NULL)
SELECT seq, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token FROM t
"""


def freezing_alarm_job(spark: SparkSession, base: str) -> DataFrame:
    """Main output (every valid reading) and the freezing-alarm side output, tagged."""
    main, alarms = T.freezing_alarms(valid(spark, base))
    cols = ["seq", "id", "ts_ms", "temperature"]
    return main.select(F.lit("main").alias("output"), *cols,
                       F.lit(None).cast("string").alias("message")) \
        .unionByName(alarms.select(F.lit("alarm").alias("output"), *cols, "message"))


FREEZING_ALARM_JOB_SQL = f"""
SELECT 'main' AS output, seq, id, ts_ms, temperature, NULL::VARCHAR AS message
FROM sensor_readings WHERE {VALID_READING_FILTER}
UNION ALL
SELECT 'alarm', seq, id, ts_ms, temperature, 'Freezing Alarm for ' || id
FROM sensor_readings WHERE {VALID_READING_FILTER} AND temperature < 32.0
"""


def write_freezing_alarms(spark: SparkSession, base: str, main_path: str, alarm_path: str) -> None:
    """Batch form of the side-output job: main readings and alarms in separate tables."""
    main, alarms = T.freezing_alarms(valid(spark, base))
    main.write.mode("overwrite").parquet(main_path)
    alarms.write.mode("overwrite").parquet(alarm_path)


def freezing_alarm_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: freezing alarms raised and the first and last alarm times."""
    _, alarms = T.freezing_alarms(valid(spark, base))
    return alarms.groupBy("id").agg(F.count(F.lit(1)).alias("alarms"),
                                    F.min("ts_ms").alias("first_ts_ms"),
                                    F.max("ts_ms").alias("last_ts_ms"))


FREEZING_ALARM_COUNTS_SQL = f"""
SELECT id, count(*) AS alarms, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM sensor_readings WHERE {VALID_READING_FILTER} AND temperature < 32.0 GROUP BY id
"""


def approx_temperature_quantiles(spark: SparkSession, base: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and one-minute window.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the shuffle
    carries sketches, not readings; ``accuracy`` bounds the rank error at n / accuracy.
    """
    rows = valid(spark, base)
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    out = rows.groupBy("id", window_end(F.col("ts_ms"), 60_000).alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("id", "window_end_ms", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"))


def sensor_silence_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that sent nothing for a minute of arrival time, and their return.

    Any row with an id is a sign of life.  Time ends with the last row of the table.
    """
    rows = readings(spark, base)
    end = rows.agg(F.max("arrival_ms")).first()[0]
    return silences(rows.select("id", "arrival_ms", F.lit(False).alias("reported")), end)


SENSOR_SILENCE_ALERT_JOB_SQL = """
WITH s AS (SELECT DISTINCT id, arrival_ms FROM sensor_readings WHERE id IS NOT NULL),
n AS (SELECT *, lead(arrival_ms) OVER (PARTITION BY id ORDER BY arrival_ms) AS next_ms FROM s),
q AS (SELECT * FROM n WHERE next_ms IS NULL OR next_ms >= arrival_ms + 60000)
SELECT id, 'silent' AS kind, arrival_ms + 60000 AS at_ms, arrival_ms AS last_seen_ms FROM q
WHERE arrival_ms + 60000 <= (SELECT max(arrival_ms) FROM sensor_readings)
UNION ALL
SELECT id, 'back', next_ms, arrival_ms FROM q WHERE next_ms IS NOT NULL
"""


def reading_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct valid reading once, as its first copy by ``seq``."""
    return T.first_copies(valid(spark, base))


READING_DEDUP_JOB_SQL = f"""
SELECT seq, arrival_ms, id, ts_ms, temperature FROM sensor_readings WHERE {VALID_READING_FILTER}
QUALIFY row_number() OVER (PARTITION BY id, ts_ms, temperature + 0.0 ORDER BY seq) = 1
"""


def temperature_spike_job(spark: SparkSession, base: str) -> DataFrame:
    """Readings more than 20 degrees away from the median of their sensor's last 21 readings."""
    return median_spikes(valid(spark, base)).select("seq", "id", "ts_ms", "temperature", "baseline")


TEMPERATURE_SPIKE_JOB_SQL = f"""
WITH b AS (SELECT *, list_sort(list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)) AS b
           FROM sensor_readings WHERE {VALID_READING_FILTER})
SELECT seq, id, ts_ms, temperature, b[(len(b) + 1) // 2] AS baseline FROM b
WHERE len(b) > 0 AND abs(round(temperature * 10) - round(b[(len(b) + 1) // 2] * 10)) > 200
"""
