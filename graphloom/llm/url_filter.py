"""URL filtering against block lists as they stood when each page was fetched.

A list's history is a set of dated changes: a domain is added to a category or
removed from it.  Each addition becomes a validity interval that ends with the
next change of the same domain and category.  An as-of join then evaluates
every capture against the entries of its host, and of the domains above it,
that were active at its fetch time.

Lists are matched to the distinct hosts, not to the captures, so a host that
has a third of all captures costs no more than another; each host's intervals
then meet its captures in one join, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str = "url") -> Column:
    """Lower-case host of a URL without user, port and final dot; null where there is none."""
    authority = F.regexp_extract(F.trim(F.col(url)), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#\\]*)", 1)
    host = F.regexp_replace(F.lower(authority), r"^.*@|:[0-9]*$|\.(?=:[0-9]*$)|\.$", "")
    return F.when(host != "", host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``domain, category, since, until`` from ``domain, category, action, changed_at`` rows.

    ``action`` is ``add`` or ``remove``.  An interval includes its start and not
    its end; ``until`` is null while the entry is active.  Of changes at the same
    time, a removal counts last.  Rows without domain, category or time, and
    with another action, are ignored; adding an active entry again changes nothing.
    """
    clean = changes.select(F.regexp_replace(F.lower(F.trim("domain")), r"^\*?\.|\.$", "").alias("domain"), "category", "action", "changed_at")
    clean = clean.where((F.col("domain") != "") & F.col("category").isNotNull() & F.col("changed_at").isNotNull()
                        & F.col("action").isin("add", "remove"))
    at_once = clean.groupBy("domain", "category", "changed_at").agg(F.max("action").alias("action"))
    history = Window.partitionBy("domain", "category").orderBy("changed_at")
    switches = (at_once.withColumn("before", F.lag("action", 1, "remove").over(history))
                .where(F.col("action") != F.col("before")))
    return (switches.withColumn("until", F.lead("changed_at").over(history)).where(F.col("action") == "add")
            .select("domain", "category", F.col("changed_at").alias("since"), "until"))


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``categories`` (of the entries active at fetch time, sorted) and ``blocked``.

    A capture without host or fetch time matches nothing and is not blocked.
    Columns of those three names are replaced.  A host's history is gathered in
    one value: it holds list changes, whose number doesn't grow with the captures.
    """
    kept = [c for c in captures.columns if c.lower() not in ("host", "categories", "blocked")]
    rows = captures.select(F.struct(*kept).alias("row"), host_of(url).alias("host"), F.col(fetched_at).alias("at"))
    hosts = rows.select("host").where(F.col("host").isNotNull()).distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    histories = (above.join(validity_intervals(changes), "domain")
                 .groupBy("host").agg(F.collect_set(F.struct("category", "since", "until")).alias("entries")))
    at = F.col("at")
    active = F.filter("entries", lambda e: (e["since"] <= at) & (e["until"].isNull() | (at < e["until"])))
    found = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda e: e["category"]))), F.array().cast("array<string>"))
    return (rows.join(histories, "host", "left").select("row.*", "host", found.alias("categories"))
            .withColumn("blocked", F.size("categories") > 0))
