"""Judging of web addresses by rules, and by path templates learnt from them.

Curated rules decide the addresses that they fit, and label them for the rest.  The paths of each host
form a tree.  Level by level, rare segments (numbers, titles) become a wildcard, and so do frequent ones
whose labels don't differ from those of their siblings; only a branch with labels of its own keeps its
name.  The share of blocked addresses in a branch, smoothed towards the branch above, decides what no
rule fits.

All of it is DataFrame functions, so nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import saved

LEVELS = 8  # deeper segments share one branch
FREQUENT = 0.02  # share of a node's addresses from which a segment can keep its name
DIFFERS = 2.0  # standard errors between a branch's share of blocked addresses and its siblings'
PRIOR = 10.0  # labelled addresses that the branch above counts for
REJECT = 0.8


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) for a host with its subdomains, below a path."""
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty without ``://``."""
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*(/[^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct of ``rule`` and ``verdict``, or null."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    own = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                  F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*own, F.lit(None).cast("struct<rule:string,verdict:string>"))


def smoothed(blocked: Column, labelled: Column, above: Column) -> Column:
    """Share of blocked addresses among the labelled ones, where the branch above counts as ``PRIOR`` more."""
    return (blocked + PRIOR * above) / (labelled + PRIOR)


def path_templates(paths: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Template of every path and the smoothed share of blocked addresses that it has.

    ``paths`` has one row for each ``host, path`` with the numbers ``pages``, ``labelled`` and ``blocked``.
    Adds ``template`` and ``block_share``.
    """
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    every = F.broadcast(paths.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("above")))
    hosts = (paths.groupBy("host").agg(*sums).join(every)
             .select("host", smoothed(F.col("blocked"), F.col("labelled"), F.col("above")).alias("block_share")))
    # Segment 0 is what stands before the first slash, always empty.
    rows = saved(paths.join(hosts, "host").withColumns({"template": F.lit(""), "segments": F.split("path", "/", levels + 1)}))
    depth = rows.agg(F.max(F.size("segments"))).first()[0] or 1
    for level in range(1, depth):
        segment = F.when(F.size("segments") > level, F.element_at("segments", level + 1))
        rows = rows.withColumn("segment", segment)
        branches = rows.filter("segment is not null").groupBy("host", "template", "segment").agg(*sums)
        nodes = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")])
        others, share = F.col("all_labelled") - F.col("labelled"), F.try_divide("all_blocked", "all_labelled")
        gap = F.abs(F.try_divide("blocked", "labelled") - F.try_divide(F.col("all_blocked") - F.col("blocked"), others))
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), others)))
        # At most 1 / FREQUENT segments of a node pass.
        named = (branches.join(nodes, ["host", "template"])
                 .filter((F.col("pages") >= FREQUENT * F.col("all_pages")) & (gap > DIFFERS * error))
                 .select("host", "template", "segment", F.col("segment").alias("name")))
        rows = (rows.join(named, ["host", "template", "segment"], "left")
                .withColumn("next", F.when(F.col("segment").isNotNull(), F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))))
        merged = rows.filter("next is not null").groupBy("host", "next").agg(F.sum("labelled").alias("own_labelled"), F.sum("blocked").alias("own_blocked"))
        rows = saved(rows.join(merged, ["host", "next"], "left").select(
            "host", "path", "pages", "labelled", "blocked", "segments", F.coalesce("next", "template").alias("template"),
            F.when(F.col("next").isNull(), F.col("block_share")).otherwise(
                smoothed(F.col("own_blocked"), F.col("own_labelled"), F.col("block_share"))).alias("block_share")))
    return rows.select("host", "path", "template", "block_share")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, url_col: str = "url", reject: float = REJECT) -> DataFrame:
    """Give every address a verdict: that of the longest fitting rule, else that of its path template.

    Adds ``host``, ``path``, ``rule`` (host and path of the rule, or null), ``verdict`` (``allow`` or
    ``block``), ``template`` and ``block_share``; columns with these names are replaced, all others stay.
    Null addresses and those without ``://`` have an empty host and path and are judged like others.
    Repeated rows stay and count as often as they occur.  ``rules`` is a short list that becomes part
    of the query plan.
    """
    host, path = host_and_path(F.col(f"`{url_col}`"))
    new = ("host", "path", "rule", "verdict", "template", "block_share")
    kept = [F.col(f"`{c}`").alias(f"__{i}") for i, c in enumerate(pages.columns)]
    found = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    paths = found.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("fits").alias("labelled"), F.count_if(F.col("fits.verdict") == "block").alias("blocked"))
    learnt = F.when(F.col("block_share") >= reject, "block").otherwise("allow")
    return found.join(path_templates(paths), ["host", "path"]).select(
        *[F.col(f"__{i}").alias(c) for i, c in enumerate(pages.columns) if c not in new],
        "host", "path", "fits.rule", F.coalesce("fits.verdict", learnt).alias("verdict"), "template", "block_share")
