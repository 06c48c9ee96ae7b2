"""Generated inputs: order-dependent operators agree with replay models and do not
depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import models
from eventflow.operators import running as R
from eventflow.operators import temporal as TP
from eventflow.operators import windows as W
from eventflow.operators.watermarks import with_watermark

READINGS = "seq long, arrival_ms long, id string, ts_ms long, temperature double"

# Small generated feeds: a few sensors, arrival steps of 0-1500 ms, event times near
# arrival with occasional large lags, temperatures on a coarse grid so ties and
# plateaus are common, and 0.0 readings included.
_row = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 1500),
                 st.one_of(st.integers(-800, 300), st.integers(-40_000, -5000)),
                 st.sampled_from([0.0, 1.0, 2.0, 3.0, 2.5]))
feeds = st.lists(_row, min_size=1, max_size=40)


def _frame(spark, rows, partitions):
    out, now = [], 1_000_000
    for i, (key, step, lag, temp) in enumerate(rows):
        now += step
        out.append((i + 1, now, key, now + lag, temp))
    return out, spark.createDataFrame(out, READINGS).repartition(partitions)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(feeds, st.integers(1, 5))
def test_rising_alerts_match_replay(spark, rows, partitions):
    data, df = _frame(spark, rows, partitions)
    want = Counter(models.rising_alerts(
        [{"seq": s, "id": k, "arrival_ms": a, "temperature": t} for s, a, k, _, t in data]))
    got = Counter((r["id"], r["alert_ms"]) for r in TP.rising_alerts(df).collect())
    assert got == want


@SETTINGS
@given(feeds, st.integers(1, 5))
def test_early_counts_match_replay(spark, rows, partitions):
    data, df = _frame(spark, rows, partitions)
    want = Counter(models.early_counts(
        [{"seq": s, "id": k, "ts_ms": ts, "temperature": t} for s, _, k, ts, t in data],
        size=3000, delay=500, every=1000))
    got = Counter(tuple(r) for r in W.early_counts(df, "id", "ts_ms", 3000, 500).select(
        "id", "window_end_ms", "wm_ms", "cnt", "is_final").collect())
    assert got == want


@SETTINGS
@given(feeds)
def test_watermark_and_running_max_ignore_partitioning(spark, rows):
    _, one = _frame(spark, rows, 1)
    _, many = _frame(spark, rows, 7)
    wm_one = sorted(tuple(r) for r in with_watermark(one, 500).select("seq", "wm_ms").collect())
    wm_many = sorted(tuple(r) for r in with_watermark(many, 500).select("seq", "wm_ms").collect())
    assert wm_one == wm_many
    best = [sorted(tuple(r) for r in R.running_max_row(df).select("seq", "max_seq").collect())
            for df in (one, many)]
    assert best[0] == best[1]


def test_buckets_split_a_hot_key(spark):
    n = 20_000
    # one key holds 90 % of the rows; seq values are clumped in two dense runs
    rows = [(i if i < n // 2 else 10**12 + i, "hot" if i % 10 else f"k{i % 50}") for i in range(n)]
    df = spark.createDataFrame(rows, "seq long, key string")
    from eventflow.operators.ordered import add_order_buckets
    bucketed, k = add_order_buckets(df, "seq", min_buckets=16, min_rows_per_bucket=100)
    assert k >= 16
    sizes = [r["count"] for r in bucketed.where("key = 'hot'").groupBy("_bucket").count().collect()]
    assert len(sizes) >= 16 and max(sizes) <= 2 * (0.9 * n) / 16
    summed = R.running_sum(spark.createDataFrame([(s, 1 if key == "hot" else 2, 1, 0) for s, key in rows],
                                                 "seq long, key long, value long, other int"))
    top = summed.where("key = 1").agg({"sum_value": "max"}).first()[0]
    assert top == sum(1 for _, key in rows if key == "hot")


@SETTINGS
@given(feeds, st.integers(1, 5))
def test_late_updates_match_replay(spark, rows, partitions):
    data, df = _frame(spark, rows, partitions)
    want = Counter(models.late_updates(
        [{"seq": s, "id": k, "ts_ms": ts} for s, _, k, ts, _ in data], size=3000, delay=500, lateness=2000))
    got = Counter(tuple(r) for r in W.late_updates(df, "id", "ts_ms", 3000, 500, 2000).select(
        "id", "window_end_ms", "cnt", "kind").collect())
    assert got == want
