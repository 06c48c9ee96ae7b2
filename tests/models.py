"""Small pure-Python models of the stateful rules, used as brute-force checks."""

from __future__ import annotations

import math


def is_valid(r: dict) -> bool:
    t = r["temperature"]
    return r["id"] is not None and r["ts_ms"] is not None and t is not None and not math.isnan(t)


def early_counts(rows, size=30_000, delay=5000, every=1000):
    """Early and final window counts, replaying rows one at a time in seq order."""
    out, open_, max_ts, wm = [], {}, None, None
    for r in sorted(rows, key=lambda r: r["seq"]):
        ts = r["ts_ms"]
        end = ts - ts % size + size
        slot = (r["id"], end)
        if wm is None or wm < end - 1:
            if slot not in open_:
                open_[slot] = {"cnt": 0, "timer": None if wm is None else (wm // every + 1) * every}
            open_[slot]["cnt"] += 1
        max_ts = ts if max_ts is None else max(max_ts, ts)
        new_wm = max_ts - delay
        if wm is None or new_wm > wm:
            for key in list(open_):
                w = open_[key]
                if new_wm >= key[1] - 1:
                    out.append((key[0], key[1], new_wm, w["cnt"], True))
                    del open_[key]
                elif w["timer"] is None or new_wm >= w["timer"]:
                    out.append((key[0], key[1], new_wm, w["cnt"], False))
                    w["timer"] = (new_wm // every + 1) * every
        wm = new_wm
    for key, w in open_.items():
        out.append((key[0], key[1], None, w["cnt"], True))
    return out


def rising_alerts(rows, hold=1000):
    """(id, alert_ms) of the rising-temperature timer, per id in seq order."""
    out, state = [], {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        k, now, v = r["id"], r["arrival_ms"], r["temperature"]
        prev, timer = state.get(k, (None, None))
        if timer is not None and timer <= now:
            out.append((k, timer))
            timer = None
        if prev is not None and prev != 0.0:
            if v < prev:
                timer = None
            elif v > prev and timer is None:
                timer = now + hold
        state[k] = (v, timer)
    for k, (_, timer) in state.items():
        if timer is not None:
            out.append((k, timer))
    return out


def late_updates(rows, size=10_000, delay=5000, lateness=5000):
    """First firings and late updates per window, replaying rows in seq order."""
    out, windows, max_ts = [], {}, None
    for r in sorted(rows, key=lambda r: r["seq"]):
        wm = None if max_ts is None else max_ts - delay
        ts = r["ts_ms"]
        end = ts - ts % size + size
        if wm is not None:
            for (k, e), w in windows.items():
                if not w["fired"] and wm >= e - 1:
                    out.append((k, e, w["cnt"], "first"))
                    w["fired"] = True
        slot = (r["id"], end)
        if wm is None or wm < end - 1 + lateness:
            w = windows.setdefault(slot, {"cnt": 0, "fired": False})
            w["cnt"] += 1
            if wm is not None and wm >= end - 1:
                out.append((slot[0], end, w["cnt"], "update" if w["fired"] else "first"))
                w["fired"] = True
        max_ts = ts if max_ts is None else max(max_ts, ts)
    for (k, e), w in windows.items():
        if not w["fired"]:
            out.append((k, e, w["cnt"], "first"))
    return out
