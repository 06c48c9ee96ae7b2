"""Jobs without a SQL statement, checked against brute-force Python models."""

from __future__ import annotations

from collections import Counter

import pytest

import models
from eventflow.plans import control, lateness, udfs
from eventflow.sources.tables import read_table


def _readings(spark, base):
    rows = read_table(spark, base, "sensor_readings").collect()
    return [r.asDict() for r in rows if models.is_valid(r.asDict())]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_early_window_counts_match_replay(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want = Counter(models.early_counts(_readings(spark, base)))
    got = Counter(tuple(r) for r in lateness.early_window_count_job(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rising_alerts_match_replay(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want = Counter(models.rising_alerts(_readings(spark, base)))
    got = Counter((r["id"], r["alert_ms"])
                  for r in control.rising_temperature_alert_job(spark, base).collect())
    assert got == want
    counts = {r["id"]: (r["alerts"], r["last_alert_ms"])
              for r in control.rising_alert_counts(spark, base).collect()}
    by_id = {}
    for k, t in want.elements():
        n, last = by_id.get(k, (0, None))
        by_id[k] = (n + 1, t if last is None else max(last, t))
    assert counts == by_id


def test_keyed_process_function_agrees_with_native_alerts(spark, data_root):
    base = f"{data_root}/odd"
    native = Counter((r["id"], r["alert_ms"]) for r in control.rising_temperature_alert_job(spark, base).collect())
    python = Counter(tuple(r) for r in udfs.keyed_process_udf(spark, base).collect())
    assert native == python


def test_co_process_function_agrees_with_native_gate(spark, data_root):
    base = f"{data_root}/odd"
    native = Counter(tuple(r) for r in control.switch_gated_readings_job(spark, base).collect())
    python = Counter(tuple(r) for r in udfs.co_process_udf(spark, base).collect())
    assert native == python
