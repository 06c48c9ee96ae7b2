"""Running (per-row) aggregates per key in arrival order.

Each input row emits one output row holding the aggregate of its key's rows so far,
so these are cumulative window frames, not ``groupBy``.  They are computed with the
bucketed two-level scheme of :mod:`eventflow.operators.ordered`: a hot key is split
into arrival-order buckets and never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.ordered import (BUCKET, add_order_buckets, preceding_values, previous_value,
                                         running_aggregate)


def running_sum(df: DataFrame, key: str = "key", value: str = "value", order: str = "seq",
                carry: str | None = "other", out: str = "sum_value") -> DataFrame:
    """Running sum of ``value`` per key; ``carry`` keeps the key's first row's value.

    Rows with a null key or value are skipped.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    bucketed, _ = add_order_buckets(rows, order, keys=[key])
    result = running_aggregate(bucketed, [order], value, "sum", out, keys=[key]).drop(BUCKET)
    if carry is None:
        return result
    firsts = rows.groupBy(key).agg(F.min_by(F.col(carry), F.col(order)).alias(f"{carry}_first"))
    return result.drop(carry).join(firsts, key).withColumnRenamed(f"{carry}_first", carry)


def running_max_row(df: DataFrame, key: str = "id", value: str = "temperature",
                    order: str = "seq", fields: tuple[str, ...] = ("ts_ms",)) -> DataFrame:
    """For every row, the whole row with the highest value of its key so far.

    On equal values the later row wins (the order column breaks the tie).  Adds
    ``max_<order>``, ``max_<value>`` and ``max_<field>`` columns.
    """
    bucketed, _ = add_order_buckets(df, order, keys=[key])
    best = F.struct(F.col(value).alias("v"), F.col(order).alias("o"),
                    *[F.col(f).alias(f) for f in fields])
    result = running_aggregate(bucketed, [order], best, "max", "_best", keys=[key]).drop(BUCKET)
    return result.select(
        "*", F.col("_best.o").alias(f"max_{order}"), F.col("_best.v").alias(f"max_{value}"),
        *[F.col(f"_best.{f}").alias(f"max_{f}") for f in fields]).drop("_best")


def running_concat(df: DataFrame, key: str = "key", items: str = "items", order: str = "seq",
                   out: str = "items_so_far") -> DataFrame:
    """Per key, the concatenation of the lists of its rows so far, in arrival order.

    A null list counts as empty and null elements are kept.  The output holds every
    prefix of a key's list, so it grows quadratically with the key's row count; the
    work is still split into arrival-order buckets.  A bucket keeps one list per key, from
    which each row takes its prefix as it is written.
    """
    rows = df.where(F.col(key).isNotNull()).withColumn(
        "_items", F.coalesce(F.col(items), F.array().cast("array<string>")))
    bucketed, k = add_order_buckets(rows, order, keys=[key])
    within = Window.partitionBy(key, BUCKET).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = bucketed.withColumn("_end", F.sum(F.size("_items")).over(within).cast("int"))
    row = F.struct(F.col("_end"), F.col(order).alias("_order"), "_items", F.struct(*df.columns).alias("_row"))
    per_bucket = counted.groupBy(key, BUCKET).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    chunks = per_bucket.withColumn("_chunk", F.flatten("_rows._items"))
    carry_w = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("_carry", F.flatten(F.collect_list("_chunk").over(carry_w)))
    lists = carried.repartition(k, key, BUCKET).select(
        F.concat("_carry", "_chunk").alias("_list"), F.size("_carry").alias("_before"), "_rows")
    return lists.select("_list", "_before", F.explode("_rows").alias("_at")) \
        .select("_at._row.*", F.slice("_list", F.lit(1), F.col("_before") + F.col("_at._end")).alias(out))


def count_window_average(df: DataFrame, key: str = "key", value: str = "value",
                         order: str = "seq", n: int = 2) -> DataFrame:
    """Integer mean of each consecutive ``n`` values of a key (``n`` = 2 by default).

    Per key in order, rows form groups of ``n``; each complete group emits the seq of
    its last row and ``sum div n`` (truncated toward zero).  A leftover incomplete
    group emits nothing.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    bucketed, k = add_order_buckets(rows, order, keys=[key])
    ranked = running_aggregate(bucketed, [order], F.lit(1), "count", "_rank", keys=[key])
    if n == 2:
        paired = previous_value(ranked, [order], value, "_prev", keys=[key], n_buckets=k)
        done = paired.where(F.col("_rank") % 2 == 0)
        pair_sum = F.col("_prev").cast("decimal(21,0)") + F.col(value).cast("decimal(21,0)")
        return done.select(key, order, (pair_sum / F.lit(2)).cast("bigint").alias("avg"))
    grouped = ranked.withColumn("_group", F.floor((F.col("_rank") - 1) / n))
    agg = grouped.groupBy(key, "_group").agg(
        F.count(F.lit(1)).alias("_n"), F.max(order).alias(order),
        F.sum(F.col(value).cast("decimal(38,0)")).alias("_sum"))
    return agg.where(F.col("_n") == n).select(key, order, (F.col("_sum") / n).cast("bigint").alias("avg"))


def median_spikes(readings: DataFrame, limit: float = 20.0, n: int = 21, key: str = "id",
                  value: str = "temperature", order: str = "seq") -> DataFrame:
    """Rows more than ``limit`` away from ``baseline``, the median of the key's ``n`` rows before.

    Of an even number of rows the lower middle value counts.  Values are compared in tenths.  The
    first row of a key has no baseline and is no spike.
    """
    bucketed, _ = add_order_buckets(readings, order, keys=[key])
    seen = preceding_values(bucketed, [order], value, n, "_before", keys=[key])
    middle = F.floor((F.size("_before") - 1) / 2).cast("int")
    compared = seen.withColumn("baseline", F.get(F.array_sort("_before"), middle)).drop("_before", BUCKET)
    apart = F.abs(F.round(F.col(value) * 10) - F.round(F.col("baseline") * 10)) > limit * 10
    return compared.where(apart & (F.col(value) != F.col("baseline")))
