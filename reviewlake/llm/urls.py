"""URL filters: lists of rules, and path templates learned from judged pages.

Each host's paths form a tree of segments. Segments that hardly recur, such as
article numbers, become wildcards unless their pages are judged unlike those around
them; sibling branches that don't differ from their parent, or differ in the same
direction, are merged; and a template is blocked when the smoothed share of blocked
pages among its judged ones exceeds a half.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Allow or block a host with all subdomains where the path starts so."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The part after the first ``://``, ASCII letters in lower case; empty for a
    null url or one without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part between host and query or fragment; may be empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def differs(bad: Column, n: Column, share: Column) -> Column:
    """-1, 0 or 1: whether ``bad`` of ``n`` pages are fewer or more than ``share`` lets
    expect, by over two standard deviations (of one page at least)."""
    off = bad - n * share
    return F.when(off * off > 4 * (n * share * (1 - share) + 1), F.signum(off)).otherwise(0.0).cast("int")


def path_templates(pages: DataFrame, levels: int = 3, least_share: float = 0.02, least_pages: int = 20) -> DataFrame:
    """Add ``parent`` and ``template`` to rows with ``host``, ``path`` and ``blocked`` (1, 0
    or null).

    Level by level, a segment keeps its name where ``least_pages`` pages have it, or at
    least ``least_share`` of the pages below the same node (and at least three), or where
    its judged pages differ from the node's. It becomes ``*`` elsewhere.

    After ``levels`` levels only branches go on that hold blocked and allowed pages and in
    which paths still part. All others are done and aren't read again, so a long path costs
    nothing by its length. What lies below the last level counts as one segment.
    """
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = stored(pages.withColumn("_parts", parts).withColumn("template", F.lit("")).withColumn("parent", F.lit("")), "branches")
    done, level = [], 0
    judged = [F.count("blocked").alias("judged"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    while True:
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        named = rows.filter(F.col("_part").isNotNull()).groupBy("host", "template", "_part").agg(F.count(F.lit(1)).alias("n"), *judged)
        below = named.groupBy("host", "template").agg(F.sum("n").alias("all"), (F.sum("bad") / F.greatest(F.sum("judged"), F.lit(1))).alias("share"))
        unlike = differs(F.col("bad"), F.col("judged"), F.col("share")) != 0
        kept = (named.filter("n >= 3").join(below, ["host", "template"])
                .filter((F.col("n") >= least_pages) | (F.col("n") >= F.col("all") * least_share) | unlike)
                .select("host", "template", "_part", F.lit(True).alias("_kept")))
        name = F.when(F.col("_part").isNull(), "").when(F.col("_kept"), F.concat(F.lit("/"), "_part")).otherwise("/*")
        rows = stored(rows.join(kept, ["host", "template", "_part"], "left")
                      .withColumn("parent", F.when(F.col("_part").isNull(), F.col("parent")).otherwise(F.col("template")))
                      .withColumn("template", F.concat("template", name)).drop("_kept", "_part"), "branches")
        level += 1
        if level < levels:
            continue
        rest = F.when(F.size("_parts") > level, F.xxhash64(F.slice("_parts", level + 1, F.greatest(F.lit(1), F.size("_parts") - level))))
        open_nodes = stored(rows.groupBy("host", "template").agg(F.min("blocked").alias("least"), F.max("blocked").alias("most"),
                                                                 F.min(rest).alias("one"), F.max(rest).alias("other"))
                            .filter("least < most and one < other").select("host", "template"), "open")
        if open_nodes.isEmpty():
            return reduce(DataFrame.unionByName, [*done, rows]).drop("_parts")
        done.append(rows.join(open_nodes, ["host", "template"], "left_anti"))
        rows = stored(rows.join(open_nodes, ["host", "template"], "left_semi"), "branches")


def judge_urls(pages: DataFrame, rules: list[UrlRule], judged: DataFrame | None = None,
               weight: float = 4.0) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for every page.

    A page with a matching rule gets the rule's verdict. The others get that of
    their template: its share of blocked pages among judged ones, smoothed by
    ``weight`` pages at the share of the same template over all hosts, that in
    turn by the share of all judged pages. ``judged`` has (page_id, blocked);
    without it the pages with a rule are the judged ones.

    A null url or one without a host has empty ``host`` and ``path`` and is
    judged as that template. Repeated rows are all returned. An empty table gives
    an empty frame. Other columns are ignored.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if judged is None:
        parsed = parsed.withColumn("blocked", (F.col("found.verdict") == "block").cast("int"))
    else:
        labels = judged.groupBy("page_id").agg(F.max(F.col("blocked").cast("int")).alias("blocked"))
        parsed = parsed.join(labels, "page_id", "left")
    rows = stored(path_templates(parsed), "templates")
    counts = [F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    leaves = rows.groupBy("host", "parent", "template").agg(*counts)
    all_n, all_bad = leaves.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((all_bad or 0) + 0.5) / ((all_n or 0) + 2.0)
    shared = leaves.groupBy("template").agg(F.sum("n").alias("shared_n"), F.sum("bad").alias("shared_bad"))
    whole = leaves.groupBy("host", "parent").agg((F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).alias("share"))
    merged = leaves.join(whole, ["host", "parent"]).withColumn("alike", differs(F.col("bad"), F.col("n"), F.col("share")))
    branch = merged.groupBy("host", "parent", "alike").agg(F.sum("n").alias("branch_n"), F.sum("bad").alias("branch_bad"))
    prior = (F.col("shared_bad") + weight * overall) / (F.col("shared_n") + weight)
    purity = (F.col("branch_bad") + weight * prior) / (F.col("branch_n") + weight)
    learned = (merged.join(branch, ["host", "parent", "alike"]).join(shared, "template")
               .select("host", "parent", "template", purity.alias("purity")))
    return rows.join(learned, ["host", "parent", "template"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("purity") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")
