"""Order-dependent aggregates that never put one key, or the whole table, in one task.

Watermarks, running sums and "previous row" lookups depend on arrival order.  Written
as a plain ``Window.orderBy(seq)`` they move every row into a single task, and written
as ``Window.partitionBy(key).orderBy(seq)`` a hot key (one sensor with a third of the
rows) does the same.  The operators here split the order into *buckets*: contiguous
ranges of the order column with roughly equal row counts, found from the quantiles of
a sample.  A running aggregate is then computed in two levels:

1. one partial aggregate per (key, bucket), a small table;
2. an exclusive running aggregate over that small table, per key, in bucket order;
3. a window inside each (key, bucket), combined with the value carried in from (2).

Only the bucket *assignment* must be monotone in the order column for the result to
be exact, so quantile errors cost balance, never correctness.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import shuffle_partitions

BUCKET = "_bucket"
# Upper bound on rows one in-bucket window sorts; sized for a task's memory.
DEFAULT_ROWS_PER_BUCKET = 250_000
# Rows dealt to one task on average.  Event rows compress so well that partitions sized by their
# compressed bytes hold many millions of them.
ROWS_PER_TASK = 500_000
# Below this many rows per bucket, task overhead outweighs the work.
MIN_ROWS_PER_BUCKET = 10_000
# Rows looked at to place the cuts between buckets; they decide balance, not results.
SAMPLED_ROWS_PER_BUCKET = 100
# Bucket tables up to this many rows are broadcast; beyond it they join by shuffle.
BROADCAST_BUCKET_ROWS = 200_000


def add_order_buckets(df: DataFrame, order_col: str, out: str = BUCKET,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      min_buckets: int | None = None,
                      min_rows_per_bucket: int = MIN_ROWS_PER_BUCKET,
                      keys: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Add ``out``: a bucket number that never decreases as ``order_col`` grows.

    Buckets hold roughly equal numbers of rows (approximate quantiles of the order
    column): at most ``rows_per_bucket`` rows each, at least ``min_buckets`` (default:
    4 x the cluster's default parallelism) so every core gets work, but no bucket
    smaller than ``min_rows_per_bucket`` rows, where tasks would cost more than the
    work.  Returns the frame and the bucket count, which bounds per-bucket tables.

    Larger frames are dealt out by ``keys`` (those of the operators that follow) and bucket,
    to a number of tasks that grows with the rows, so that a task's memory does not.
    """
    spark = df.sparkSession
    if min_buckets is None:
        min_buckets = 4 * _parallelism(spark)

    values = df.select(F.col(order_col).alias("v")).where("v is not null")
    n = values.count()
    k = max(1, min(math.ceil(n / min_rows_per_bucket),
                   max(min_buckets, math.ceil(n / rows_per_bucket))))
    # One bucket: a column-dependent zero, so joins on the bucket stay equi-joins
    # instead of being folded into a constant condition.
    single = F.when(F.col(order_col).isNotNull(), F.lit(0))
    if k <= 1:
        return df.withColumn(out, single), 1
    # What the tasks send to find the cuts grows with the buckets, not with the rows.
    fraction = SAMPLED_ROWS_PER_BUCKET * k / n
    sampled = values.sample(fraction, seed=0) if fraction < 1 else values
    cuts = sampled.agg(F.percentile_approx("v", [i / k for i in range(1, k)], max(10_000, 20 * k))).first()[0]
    splits = sorted({float(s) for s in cuts or []})
    if not splits:
        return df.withColumn(out, single), 1
    tmp = f"{out}_order"
    bucketizer = Bucketizer(splits=[-math.inf] + splits + [math.inf], inputCol=tmp,
                            outputCol=out, handleInvalid="keep")
    bucketed = bucketizer.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    bucketed = bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))
    if n > ROWS_PER_TASK:
        bucketed = bucketed.repartition(max(_parallelism(spark), math.ceil(n / ROWS_PER_TASK)), *keys, out)
    return bucketed, len(splits) + 1


def _parallelism(spark) -> int:
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return shuffle_partitions(spark)


def _agg(how: str, col: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[how](col)


def _carry_agg(how: str, col: Column) -> Column:
    # Partial results combine with: max of maxima, min of minima, sum of sums/counts.
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[how](col)


def _combine(how: str, before: Column, inner: Column) -> Column:
    if how == "max":
        return F.greatest(before, inner)
    if how == "min":
        return F.least(before, inner)
    if how == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inner, F.lit(0))
    return F.when(before.isNull() & inner.isNull(), F.lit(None)) \
        .otherwise(F.coalesce(before, F.lit(0)) + F.coalesce(inner, F.lit(0)))


def _join_bucket_table(df: DataFrame, table: DataFrame, on: list[str],
                       table_rows: int | None) -> DataFrame:
    if table_rows is not None and table_rows <= BROADCAST_BUCKET_ROWS:
        table = F.broadcast(table)
    return df.join(table, on=on, how="left")


def running_aggregate(df: DataFrame, order_cols: Sequence[str], value: Column | str,
                      how: str, out: str, keys: Sequence[str] = (),
                      inclusive: bool = True, bucket: str = BUCKET,
                      n_buckets: int | None = None) -> DataFrame:
    """Running ``max``/``min``/``sum``/``count`` of ``value`` in ``order_cols`` order.

    Per ``keys`` (or over the whole frame), including the current row or only the rows
    before it.  ``df`` must carry ``bucket`` from :func:`add_order_buckets` on the
    first order column.  ``value`` may be a struct, compared field by field.
    """
    keys = list(keys)
    value_col = F.col(value) if isinstance(value, str) else value
    tmp_value, part, before, inner = f"{out}_v", f"{out}_part", f"{out}_before", f"{out}_inner"
    df = df.withColumn(tmp_value, value_col)
    parts = df.groupBy(*keys, bucket).agg(_agg(how, F.col(tmp_value)).alias(part))
    carry = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, bucket, _carry_agg(how, F.col(part)).over(carry).alias(before))
    table_rows = n_buckets if not keys else None
    joined = _join_bucket_table(df, parts, keys + [bucket], table_rows)
    end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*keys, bucket).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, end))
    joined = joined.withColumn(inner, _agg(how, F.col(tmp_value)).over(within))
    return joined.withColumn(out, _combine(how, F.col(before), F.col(inner))) \
        .drop(tmp_value, before, inner)


def neighbour_values(df: DataFrame, order_cols: Sequence[str], value: Column | str,
                     prev_out: str | None, next_out: str | None, keys: Sequence[str] = (),
                     bucket: str = BUCKET, n_buckets: int | None = None) -> DataFrame:
    """The value of the previous and/or next row in order (per ``keys``); null at the ends.

    Inside a bucket these are ``lag``/``lead``; the first row of a bucket takes the last
    value of the key's previous non-empty bucket, and the last row the first value of
    the next one, from one small per-bucket table.
    """
    keys = list(keys)
    value_col = F.col(value) if isinstance(value, str) else value
    tag = prev_out or next_out
    tmp_value, head, tail = f"{tag}_v", f"{tag}_head", f"{tag}_tail"
    carried_prev, carried_next = f"{tag}_carried_prev", f"{tag}_carried_next"
    df = df.withColumn(tmp_value, value_col)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    ends = df.groupBy(*keys, bucket).agg(F.min_by(F.col(tmp_value), order_struct).alias(head),
                                         F.max_by(F.col(tmp_value), order_struct).alias(tail))
    across = Window.partitionBy(*keys).orderBy(bucket)
    ends = ends.select(*keys, bucket, F.lag(tail).over(across).alias(carried_prev),
                       F.lead(head).over(across).alias(carried_next))
    table_rows = n_buckets if not keys else None
    joined = _join_bucket_table(df, ends, keys + [bucket], table_rows)
    within = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    if prev_out:
        joined = joined.withColumn(prev_out, F.when(F.lag(F.lit(1)).over(within).isNull(),
                                                    F.col(carried_prev))
                                   .otherwise(F.lag(tmp_value).over(within)))
    if next_out:
        joined = joined.withColumn(next_out, F.when(F.lead(F.lit(1)).over(within).isNull(),
                                                    F.col(carried_next))
                                   .otherwise(F.lead(tmp_value).over(within)))
    return joined.drop(tmp_value, carried_prev, carried_next)


def preceding_values(df: DataFrame, order_cols: Sequence[str], value: str, n: int, out: str,
                     keys: Sequence[str] = (), bucket: str = BUCKET) -> DataFrame:
    """``out``: the last ``n`` values before each row (per ``keys``), the newest first.

    ``value`` must not be null.  A bucket is given the last ``n`` values of the key's earlier ones.
    """
    keys = list(keys)
    place, carried = f"{out}_place", f"{out}_carried"
    from_end = Window.partitionBy(*keys, bucket).orderBy(*[F.desc(c) for c in order_cols])
    last = df.withColumn(place, F.row_number().over(from_end)).where(F.col(place) <= n)
    tails = last.groupBy(*keys, bucket).agg(F.sort_array(F.collect_list(F.struct(place, value)))[value].alias(carried))
    # Every bucket here has a value at least, so n of them are enough.
    earlier = Window.partitionBy(*keys).orderBy(F.desc(bucket)).rowsBetween(1, n)
    carry = tails.select(*keys, bucket, F.slice(F.flatten(F.collect_list(carried).over(earlier)), 1, n).alias(carried))
    inside = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(-n, -1)
    newest_first = F.concat(F.reverse(F.collect_list(value).over(inside)), F.col(carried))
    return df.join(carry, [*keys, bucket]).withColumn(out, F.slice(newest_first, 1, n)).drop(carried)


def previous_value(df: DataFrame, order_cols: Sequence[str], value: Column | str, out: str,
                   keys: Sequence[str] = (), bucket: str = BUCKET,
                   n_buckets: int | None = None) -> DataFrame:
    """The value of the previous row in order (per ``keys``), null for the first row."""
    return neighbour_values(df, order_cols, value, out, None, keys, bucket, n_buckets)


def next_value(df: DataFrame, order_cols: Sequence[str], value: Column | str, out: str,
               keys: Sequence[str] = (), bucket: str = BUCKET,
               n_buckets: int | None = None) -> DataFrame:
    """The value of the next row in order (per ``keys``), null for the last row."""
    return neighbour_values(df, order_cols, value, None, out, keys, bucket, n_buckets)
