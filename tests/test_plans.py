"""Physical plans: native jobs stay in the JVM, never loop-join or cross-join, and prune."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventflow.plans import  lateness, sensors, text


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(sensors.freezing_alarm_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:string,ts_ms:bigint,temperature:double>" in plan
    assert "PushedFilters: [IsNotNull(id), IsNotNull(ts_ms), IsNotNull(temperature)" in plan


def test_watermark_has_no_single_partition_pass_over_rows(spark, data_root):
    plan = _plan(lateness.sensor_window_average_job(spark, f"{data_root}/sf0.001"))
    # the only single-partition exchange is over the per-bucket maxima table
    assert plan.count("SinglePartition") == 1
    assert "hashpartitioning(_bucket" in plan
