"""Approximate jobs stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

from eventflow.plans import edits, sensors, text
from support import duck

BASE = "sf0.01"


def test_distinct_words_within_five_percent(spark, data_root):
    base = f"{data_root}/{BASE}"
    exact = dict(duck(base).execute(f"""
        SELECT arrival_ms - arrival_ms % 60000 + 60000, count(DISTINCT word)
        FROM ({text._WORDS_SQL}) GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in text.approx_distinct_words_per_window(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_distinct_editors_within_five_percent(spark, data_root):
    base = f"{data_root}/{BASE}"
    exact = dict(duck(base).execute("""
        SELECT arrival_ms - arrival_ms % 60000 + 60000, count(DISTINCT "user")
        FROM page_edits WHERE "user" IS NOT NULL GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in edits.approx_distinct_editors_per_window(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_heavy_hitters_bounds(spark, data_root):
    base = f"{data_root}/{BASE}"
    exact = dict(duck(base).execute(f"SELECT word, count(*) FROM ({text._WORDS_SQL}) GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r[0]: r[1] for r in text.approx_word_heavy_hitters(spark, base).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(c - exact[w]) <= 0.0005 * n for w, c in got.items())


def test_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/{BASE}"
    values = {}
    for id_, end, t in duck(base).execute(f"""
            SELECT id, ts_ms - ts_ms % 60000 + 60000, temperature FROM sensor_readings
            WHERE {sensors.VALID_READING_FILTER}""").fetchall():
        values.setdefault((id_, end), []).append(t)
    rows = sensors.approx_temperature_quantiles(spark, base).collect()
    assert {(r["id"], r["window_end_ms"]) for r in rows} == set(values)
    for r in rows:
        temps = sorted(values[(r["id"], r["window_end_ms"])])
        n = len(temps)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
