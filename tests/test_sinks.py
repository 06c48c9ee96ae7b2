"""Batch sinks: text output of the file word count, split tables of the routing jobs."""

from __future__ import annotations

import os
from collections import Counter

from eventflow.plans import lateness, sensors, text
from eventflow.sources.text import read_lines


def test_file_word_count_writes_pairs_over_several_files(spark, tmp_path):
    a, b = tmp_path / "a.txt", tmp_path / "b.txt"
    a.write_text("To be, or not\nto be\n\n")
    b.write_text("to be\n")
    out = str(tmp_path / "out")
    text.write_file_word_count(spark, [str(a), str(b)], out, single_file=True)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert Counter(lines) == Counter(["(to,1)", "(to,2)", "(to,3)", "(be,1)", "(be,2)", "(be,3)",
                                      "(or,1)", "(not,1)"])
    text.write_file_word_count(spark, [str(b)], out)
    assert Counter(r[0] for r in spark.read.text(out).collect()) == Counter(["(to,1)", "(be,1)"])
    assert read_lines(spark, [str(a), str(b)]).count() == 4


def test_quarantine_and_late_split_tables(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "q")
    sensors.write_quarantine(spark, base, clean, quarantine)
    total = sensors.readings(spark, base).count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(quarantine).count() == total
    assert spark.read.parquet(quarantine).where("reason IS NULL").count() == 0
    on_time, late = str(tmp_path / "on"), str(tmp_path / "late")
    lateness.write_late_split(spark, base, on_time, late)
    assert spark.read.parquet(on_time).count() + spark.read.parquet(late).count() == \
        sensors.valid(spark, base).count()
    assert spark.read.parquet(late).where("message NOT LIKE '*** late reading *** %'").count() == 0
