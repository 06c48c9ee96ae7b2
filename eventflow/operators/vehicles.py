"""What the telemetry messages of a vehicle say in device-time order: status, distance, fault streaks.

Messages come late, repeated and in any order.  They are put in order by device time, then by
their place in the topic, so no result depends on how they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.time import window_start
from eventflow.operators.ordered import add_order_buckets, neighbour_values, running_aggregate
from eventflow.operators.telemetry import MESSAGE_KEY, distinct_messages
from eventflow.session import reuse_table

HOUR_MS = 3_600_000
# Vehicles report more often than this; a longer stretch without a message is a gap.
LONGEST_STRETCH_MS = 300_000
DEVICE_ORDER = ["sj", *MESSAGE_KEY]


def vehicle_messages(records: DataFrame, value: str = "value") -> DataFrame:
    """Messages with a vehicle (``vin``) and a whole device time (``sj``), copies kept.

    Returns the message key, vin, sj, soc and speed (null unless they are JSON numbers) and fault.
    """
    def read(v: Column) -> Column:
        vin = F.when(J.is_object(v) & J.is_string_field(v, "vin"), F.nullif(J.field_text(v, "vin"), F.lit("")))
        return F.struct(vin.alias("vin"), J.whole_number(v, "sj").alias("sj"), v.alias("parsed"))

    # Filtered before they are rows: a filter on rows would parse each value again for its conditions.
    kept = F.filter(F.array(J.from_parsed(F.col(value), read)), lambda m: m["vin"].isNotNull() & m["sj"].isNotNull())
    parsed = F.col("parsed")
    # Columns of their own, so that a job reads only the fields it uses.
    return records.select(*MESSAGE_KEY, F.inline(kept)).select(
        *MESSAGE_KEY, "vin", "sj", J.number(parsed, "soc").alias("soc"), J.number(parsed, "speed").alias("speed"),
        J.any_fault(parsed).alias("fault"))


def latest_messages(messages: DataFrame) -> DataFrame:
    """Per vehicle its latest message and the time of its last fault.

    Both are maxima, so results of parts of the feed merge by taking maxima again, copies included.
    """
    latest = F.max(F.struct(*DEVICE_ORDER, "soc", "speed", "fault"))
    return messages.groupBy("vin").agg(latest.alias("latest"), F.max(F.when(F.col("fault"), F.col("sj"))).alias("last_fault_ms"))


def status_rows(latest: DataFrame) -> DataFrame:
    """The status that the rows of :func:`latest_messages` stand for."""
    return latest.select("vin", F.col("latest.sj").alias("last_ms"), "latest.soc", "latest.speed",
                         F.col("latest.fault").alias("in_fault"), "last_fault_ms")


def driven_hours(messages: DataFrame, longest_ms: int = LONGEST_STRETCH_MS) -> DataFrame:
    """Distance per vehicle and UTC hour: from each message to the next, its speed holds.

    Copies of a message follow each other without time between them, so they add nothing.
    """
    told = reuse_table(messages.where(F.col("speed") >= 0).select("vin", *DEVICE_ORDER, "speed"), "driven_hours")
    bucketed, k = add_order_buckets(told, "sj", keys=["vin"])
    followed = neighbour_values(bucketed, DEVICE_ORDER, "sj", None, "next_ms", keys=["vin"], n_buckets=k)
    # Device times may lie so far apart that their difference is no long.
    driven = followed.where(F.try_subtract("next_ms", "sj").between(1, longest_ms))
    hours = driven.withColumn("hour_start_ms", F.explode(F.sequence(
        window_start(F.col("sj"), HOUR_MS), window_start(F.col("next_ms") - 1, HOUR_MS), F.lit(HOUR_MS).cast("bigint"))))
    inside = F.least("next_ms", F.col("hour_start_ms") + HOUR_MS) - F.greatest("sj", "hour_start_ms")
    return hours.groupBy("vin", "hour_start_ms").agg(
        F.sum(inside).alias("covered_ms"), F.sum(F.col("speed") * inside / HOUR_MS).alias("km"))


def fault_streaks(messages: DataFrame) -> DataFrame:
    """Runs of fault messages with no other message of the vehicle between them."""
    told = reuse_table(distinct_messages(messages).select("vin", *DEVICE_ORDER, "fault"), "fault_streaks")
    bucketed, k = add_order_buckets(told, "sj", keys=["vin"])
    fine = F.when(F.col("fault"), 0).otherwise(1)
    numbered = running_aggregate(bucketed, DEVICE_ORDER, fine, "sum", "fine_before", keys=["vin"], n_buckets=k)
    streaks = numbered.where("fault").groupBy("vin", "fine_before").agg(
        F.min(F.struct(*DEVICE_ORDER)).alias("first"), F.max("sj").alias("end_ms"), F.count(F.lit(1)).alias("messages"))
    return streaks.select("vin", F.col("first.sj").alias("start_ms"), "end_ms", "messages",
                          F.col("first.kafka_partition").alias("first_partition"), F.col("first.kafka_offset").alias("first_offset"))
