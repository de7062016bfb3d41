"""Filtering web captures by dated URL lists.

A list's entries say from when on a rule blocks, allows or is removed. They
become validity intervals, and an as-of join finds for every capture the
entries that were active when it was fetched. So a page is judged by the list
of its day, however the list changed later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.tables import saved

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (rule, action, valid_from, valid_to) of entries (rule, action, dated_at).

    An entry holds until the next one of its rule; 'remove' only ends what was
    before. Of entries with the same rule and date the action first in the
    alphabet counts. Entries that lack a value are ignored. The last interval
    has no end.
    """
    once = entries.where("rule is not null and action is not null and dated_at is not null").groupBy(
        F.lower("rule").alias("rule"), "dated_at").agg(F.min("action").alias("action"))
    following = F.lead("dated_at").over(Window.partitionBy("rule").orderBy("dated_at"))
    return (once.select("rule", "action", F.col("dated_at").alias("valid_from"), following.alias("valid_to"))
            .where("action <> 'remove'"))


def rules_of(url: Column) -> Column:
    """All rules that can match a URL: its host, every parent domain, and its page without the query."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = F.concat(host, F.lower(F.regexp_extract(url, _PATH, 1)))
    return F.when(host != "", F.array_distinct(F.array_append(domains, page)))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture's active entry: page_id, url, fetched_at, action, rule, valid_from.

    Rules are hosts or domains, which hold for everything below them, or pages
    such as "example.com/path". If several are active, the longest decides. A
    capture without an active entry, a host or a fetch time has a null action.
    Returns one row per row of `captures` (page_id, url, fetched_at).
    """
    lists = saved(validity(entries), "list-intervals")
    visits = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = visits.select("url", "fetched_at", F.explode(rules_of(F.col("url"))).alias("rule"))
    active = asked.join(lists, "rule").where("valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)")
    longest = active.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "action", "valid_from")).alias("entry"))
    return captures.select("page_id", "url", "fetched_at").join(longest, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "entry.action", "entry.rule", "entry.valid_from")
