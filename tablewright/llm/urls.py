"""Judging web pages by their URL: stated rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages. Few labels say little, so
each estimate is shrunk towards that of the level above (host, registered domain, suffix,
all pages), by beta-binomial priors whose strength follows from how much the groups of a
level really differ.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A page is blocked if its host's share of bad pages is above this ...
BAD_SHARE = 0.5
#: ... with a margin of this many standard deviations of the estimate.
MARGIN = 1.645

#: Rules as (host, path, verdict); each holds for the host's subdomains too.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Suffixes of two labels under which domains are registered. A full list can be passed instead.
SUFFIXES = [
    "ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
    "com.hk", "com.mx", "com.sg", "com.tr", "com.tw", "gov.au", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
]

#: Pages of a host are spread over this many tasks when they meet its reputation.
HOST_SLICES = 16

_PARTS = r"://([^/?#]*)([^?#]*)"
LEVELS = ["suffix", "domain", "host"]


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case;
    empty for null and for URLs without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or nulls."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Registered ``domain`` and ``suffix`` of each host, without user names and ports.

    The suffix is the longest listed one or else the last label, and the domain has one
    label more. Numeric addresses are domains of their own, without a suffix.
    """
    name = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    listed: dict[int, list[str]] = {}
    for suffix in suffixes:
        listed.setdefault(suffix.count(".") + 1, []).append(suffix)
    labels = F.lit(1)
    for n in sorted(listed):
        labels = F.when(F.substring_index("_name", ".", -n).isin(listed[n]), n).otherwise(labels)
    last = F.call_function("substring_index", F.col("_name"), F.lit("."), -F.col("_labels"))
    more = F.call_function("substring_index", F.col("_name"), F.lit("."), -F.col("_labels") - 1)
    address = F.col("_name").rlike(r"^([0-9.]+|\[.*\])$")
    named = hosts.withColumn("_name", name).withColumn("_labels", labels)
    return named.withColumns(
        {"domain": F.when(address, F.col("_name")).otherwise(more), "suffix": F.when(address, "").otherwise(last)}
    ).drop("_name", "_labels")


def host_reputation(hosts: DataFrame, outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``(host, bad_share, bad_bound)`` for the distinct hosts of ``hosts``: the expected
    share of bad pages and its lower bound.

    ``outcomes`` has a ``url`` and whether the page was ``bad`` for each labelled page; rows
    without a label are ignored. Hosts without labels take their estimate from the level
    above. Without any labelled page nothing is known to be bad.
    """
    labelled = outcomes.filter("bad is not null").select(url_host("url").alias("host"), F.col("bad").cast("int").alias("bad"))
    counted = _levels(labelled.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("k")), suffixes)
    total = counted.agg(F.coalesce(F.sum("k") / F.sum("n"), F.lit(0.0))).first()[0]
    known = _levels(hosts.select("host").distinct(), suffixes).withColumns({"mean": F.lit(float(total)), "variance": F.lit(0.0)})
    seen = counted.withColumn("mean", F.lit(float(total)))
    for level in LEVELS:
        groups = seen.groupBy(level).agg(F.sum("n").alias("all"), F.sum("k").alias("bad"), F.first("mean").alias("prior"))
        spread = F.col("prior") * (1 - F.col("prior"))
        alike = (F.sum(F.col("all") * (F.col("bad") / F.col("all") - F.col("prior")) ** 2) - F.sum(spread)) / F.nullif(F.sum(spread * (F.col("all") - 1)), F.lit(0.0))
        found = groups.agg(alike).first()[0]
        weight = 1 / min(max(found or 0.0, 1e-3), 0.5) - 1
        groups = groups.select(level, "all", "bad")
        bad, n = F.coalesce("bad", F.lit(0)), F.coalesce("all", F.lit(0))
        mean = (bad + F.lit(weight) * F.col("mean")) / (n + weight)
        # What is unknown about the level above counts as far as the estimate rests on it.
        variance = F.col("variance") * (F.lit(weight) / (n + weight)) ** 2 + mean * (1 - mean) / (n + weight + 1)
        known = known.join(groups, level, "left").withColumns({"mean": mean, "variance": variance}).drop("all", "bad")
        seen = seen.join(groups, level).withColumn("mean", mean).drop("all", "bad")
    bound = F.col("mean") - F.lit(MARGIN) * F.sqrt("variance")
    return known.select("host", F.col("mean").alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("bad_bound"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    rules: list[tuple[str, str, str]] = RULES,
    bad_share: float = BAD_SHARE,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share)`` for every row of ``pages``.

    The longest fitting rule decides, and for pages without one the host's reputation:
    ``block`` if the lower bound of its share of bad pages is above ``bad_share``.

    Null URLs and those without ``://`` have an empty host, which is judged like any other.
    Repeated rows are each judged, an empty table gives no rows, and other columns of
    ``pages`` play no part, whatever their names.
    """
    placed = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url")).select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    fitting = matching_rule(F.col("host"), F.col("path"), rules)
    slices = F.explode(F.sequence(F.lit(0), F.lit(HOST_SLICES - 1))).alias("slice")
    known = host_reputation(placed, outcomes, suffixes).select("*", slices)
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_SLICES)).cast("int"))
    judged = placed.join(known, ["host", "slice"]).withColumn("found", fitting)
    own = F.when(F.col("bad_bound") > bad_share, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", own).alias("verdict"), "bad_share")
