"""Filter captured pages by URL lists as they stood when each page was fetched.

A list is a log of dated entries that add or remove a pattern: a host with all its
subdomains (``ads.example``) or a path below a host (``example.org/feed``).  Entries become
intervals of validity.  A capture is looked up under every pattern that could cover its
URL and meets the one interval of that pattern that holds its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (list, pattern, listed boolean, since) into intervals (list, pattern, since, until).

    An interval ends with the next entry of the same list and pattern; the last one is open.
    Of entries at the same time the one that lists wins.  Rows with a null list, pattern,
    ``listed`` or ``since`` say nothing and are left out.
    """
    pattern = F.lower(F.regexp_replace(F.trim("pattern"), r"^\.|/+$", ""))
    events = (entries.select("list", pattern.alias("pattern"), "listed", "since").dropna()
              .groupBy("list", "pattern", "since").agg(F.max("listed").alias("listed")))
    following = F.lead("since").over(Window.partitionBy("list", "pattern").orderBy("since"))
    return events.withColumn("until", following).where("listed").drop("listed")


def covering_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, every parent domain, and every path below the host."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels) - k + 1), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda step: step != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda k: F.concat_ws("/", host, F.slice(steps, 1, k)))) \
        .otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lists``, the sorted lists that cover each capture at its time, and ``blocked``.

    ``captures`` needs url and fetched_at; other columns pass through, save those named
    lists and blocked, which are replaced.  Without a url, a host in it or a time a capture
    is covered by no list.  Repeated captures each keep their row.
    """
    intervals = validity_intervals(entries)
    # One row for each distinct visit and pattern, however many captures share it.
    visits = (captures.select("url", "fetched_at").dropna().distinct()
              .withColumn("pattern", F.explode(F.array_distinct(covering_patterns(F.col("url"))))))
    fits = ((visits["pattern"] == intervals["pattern"]) & (visits["fetched_at"] >= intervals["since"])
            & (intervals["until"].isNull() | (visits["fetched_at"] < intervals["until"])))
    hits = (visits.join(intervals, fits).groupBy("url", "fetched_at")
            .agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return (captures.drop("lists", "blocked").join(hits, ["url", "fetched_at"], "left")
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
            .withColumn("blocked", F.size("lists") > 0))
