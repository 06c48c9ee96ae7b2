"""Row-wise operators on sensor readings: validation, filters, projections, side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.readings import fahrenheit_to_celsius, reject_reason, valid_reading
from eventflow.functions.text import UNDERSCORE_CHAR, java_split


def valid_readings(df: DataFrame) -> DataFrame:
    """Readings with an id, an event time and a real temperature; the rest are ignored."""
    return df.where(valid_reading())


def quarantine_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): valid rows unchanged, and rejected rows with their ``reason``."""
    tagged = df.withColumn("reason", reject_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def validation_report(df: DataFrame, order: str = "seq") -> DataFrame:
    """One row per reading: status ``valid`` or ``rejected`` and the first rule broken."""
    reason = reject_reason()
    return df.select(order, F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
                     .alias("status"), reason.alias("reason"))


def filter_threshold(df: DataFrame, value: str = "temperature", minimum: float = 25.0) -> DataFrame:
    return df.where(F.col(value) >= F.lit(minimum))


def to_celsius(df: DataFrame, value: str = "temperature", out: str = "celsius") -> DataFrame:
    return df.withColumn(out, fahrenheit_to_celsius(F.col(value)))


def split_ids(df: DataFrame, col: str = "id", order: str = "seq") -> DataFrame:
    """One row per piece of the id split at underscores (Java split rules)."""
    return df.where(F.col(col).isNotNull()).select(
        order, F.posexplode(java_split(F.col(col), UNDERSCORE_CHAR)).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def freezing_alarms(df: DataFrame, below: float = 32.0, key: str = "id",
                    value: str = "temperature") -> tuple[DataFrame, DataFrame]:
    """(main, alarms): every reading passes; one below ``below`` also raises an alarm."""
    alarms = df.where(F.col(value) < F.lit(below)).withColumn(
        "message", F.concat(F.lit("Freezing Alarm for "), F.col(key)))
    return df, alarms


def project_readings(df: DataFrame, *cols: str) -> DataFrame:
    """Keep only the named columns (duplicates stay; a projection never drops rows)."""
    return df.select(*cols)


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Bag union of inputs with the same columns, matched by name; duplicates stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def render_records(df: DataFrame, style: str) -> DataFrame:
    """One text column ``line`` per row, in one of the export formats.

    * ``word_count``: ``<word> : <cnt>``
    * ``pair``: ``(<word>,<cnt>)``
    * ``late_reading``: ``*** late reading *** <id>``
    * ``event_json``: the event as a JSON object of its name, datetime and ts_ms
    """
    if style == "word_count":
        line = F.concat(F.col("word"), F.lit(" : "), F.col("cnt").cast("string"))
    elif style == "pair":
        line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")"))
    elif style == "late_reading":
        line = F.concat(F.lit("*** late reading *** "), F.col("id"))
    elif style == "event_json":
        line = F.to_json(F.struct("name", "datetime", "ts_ms"))
    else:
        raise ValueError(f"unknown style {style!r}")
    return df.select(line.alias("line"))


def first_copies(readings: DataFrame) -> DataFrame:
    """The first copy by ``seq`` of readings equal in id, ts_ms and temperature (0.0 equals -0.0)."""
    first = F.min_by(F.struct("seq", "arrival_ms", "temperature"), F.col("seq")).alias("first")
    return readings.groupBy("id", "ts_ms", F.col("temperature").alias("same")).agg(first).select(
        "first.seq", "first.arrival_ms", "id", "ts_ms", "first.temperature")
