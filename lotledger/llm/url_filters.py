"""URL filters that apply the lists of the day on which a page was fetched.

Block lists change. An entry's dated additions and removals become intervals in
which it was active, and each capture meets the entries that were active when it
was fetched: an as-of join. An entry is a domain, which covers its subdomains, or
a domain with a path, which covers everything below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.graph import spread_join


def _host(url: Column) -> Column:
    """Lower-case host without user, port, a leading www or a final point."""
    place = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?([^/?#\s]*)", 1)
    return F.regexp_replace(F.lower(F.regexp_replace(place, r"^.*@|:\d*$", "")), r"^www\.|\.$", "")


def _steps(url: Column) -> Column:
    """The path's non-empty segments."""
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?[^/?#\s]*([^?#\s]*)", 1)
    return F.filter(F.split(path, "/"), lambda s: s != "")


def site_keys(url: Column, depth: int) -> Column:
    """What an entry may name to cover ``url``: its host, the domains above, and its paths to ``depth`` segments."""
    host, steps = _host(url), _steps(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    deepest = F.least(F.size(steps), F.lit(depth))
    paths = F.when(deepest > 0, F.transform(F.sequence(F.lit(1), F.greatest(deepest, F.lit(1))), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    return F.filter(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))), lambda k: k != "")


def active_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (list, entry, key, active_from, active_until) from dated ``changes`` (list, entry, changed_on, listed).

    ``active_until`` is the first day on which the entry is off the list again; NULL
    if it still stands. A removal wins over an addition on the same day. Changes
    without an entry or a date count for nothing.
    """
    key = F.concat_ws("/", _host(F.col("entry")), F.when(F.size(_steps(F.col("entry"))) > 0, F.array_join(_steps(F.col("entry")), "/")))
    days = (changes.where("entry IS NOT NULL AND changed_on IS NOT NULL AND listed IS NOT NULL").withColumn("key", key).where("key != ''")
            .groupBy("list", "key", "changed_on").agg(F.min("listed").alias("listed"), F.min("entry").alias("entry")))
    # One row per day of change; days that change nothing are left out.
    in_turn = Window.partitionBy("list", "key").orderBy("changed_on")
    turns = days.withColumn("before", F.lag("listed").over(in_turn)).where("listed != coalesce(before, false)")
    return turns.withColumn("active_until", F.lead("changed_on").over(in_turn)).where("listed").select(
        "list", "entry", "key", F.col("changed_on").alias("active_from"), "active_until")


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_on: str = "fetched_on") -> DataFrame:
    """``captures`` with ``matches``: the (list, entry) that covered each page when it was fetched; empty if none did.

    Equal URLs of a day are looked up once, however often they were captured, and
    the answer is joined to all captures in a shuffle that adaptive execution can
    split. Captures without a URL or a day match nothing. Repeated rows keep their
    number. A column of ``captures`` named ``matches`` gives way to the new one.
    """
    captures = captures.drop("matches")
    intervals = active_intervals(changes)
    depth = intervals.agg(F.max(F.size(F.split("key", "/")) - 1)).first()[0] or 0
    looked_up = (captures.select(F.col(f"`{url}`").alias("page"), F.col(f"`{fetched_on}`").alias("day")).where("page IS NOT NULL AND day IS NOT NULL")
                 .distinct().select("page", "day", F.explode(F.array_distinct(site_keys(F.col("page"), depth))).alias("key")))
    met = spread_join(looked_up, intervals, ["key"]).where("active_from <= day AND (active_until IS NULL OR day < active_until)")
    answers = met.groupBy("page", "day").agg(F.array_sort(F.collect_set(F.struct("list", "entry"))).alias("matches"))
    answers = answers.withColumnsRenamed({"page": url, "day": fetched_on})
    return spread_join(captures, answers, [url, fetched_on], "left").withColumn(
        "matches", F.coalesce("matches", F.array().cast("array<struct<list:string,entry:string>>")))
