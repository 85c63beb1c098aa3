"""Secret scans over an incremental ledger of text versions.

Every version of a document is known by the hash of its content. A version is
scanned once by each version of each rule; the ledger keeps what was found, and
findings are joined back to every document that holds the content.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reviewlake.llm.tables import stored


class Rule(NamedTuple):
    """A kind of secret: a pattern, and how many characters its ``group`` needs.
    Raise ``version`` with any change, so that known contents are scanned again."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
# Matches of a text whose places are added up together.
PART = 256
_LEDGER = "content string, kind string, version int, spans array<struct<start: int, end: int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """The rule's matches in ``text``, as (start, end) in code points from 0,
    leftmost first and without overlaps; those with a short group are dropped."""
    pattern = F.lit(rule.pattern)
    if rule.group == 0:  # a run that is long enough: find only those
        pattern = F.lit(rule.pattern.removesuffix("+") + "{%d,}" % (rule.least - len(rule.pattern.partition("[")[0])))
    # Cut at the matches, a text is gaps and matches in turn, so places are sums of lengths.
    # There is one more gap than matches.
    hits = lambda found: F.slice(F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("found"),
        (F.length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least).alias("long"))), 1, F.size(found))

    def place(so_far: Column, hit: Column) -> Column:
        start = so_far["to"] + hit["gap"]
        end = start + hit["found"]
        return F.struct(end.alias("to"), F.when(hit["long"], F.array_append(so_far["spans"], F.struct(start.alias("start"), end.alias("end"))))
                        .otherwise(so_far["spans"]).alias("spans"))

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end")))

    # Sums are taken in parts, as a list that grows by one match is copied every time.
    nothing = F.struct(F.lit(0).alias("to"), F.from_json(F.lit("[]"), "array<struct<start: int, end: int>>").alias("spans"))
    cut = lambda all_: F.transform(F.sequence(F.lit(0), (F.size(all_) / PART).cast("int")),
                                   lambda i: F.aggregate(F.slice(all_, i * PART + 1, PART), nothing, place))
    starts = lambda of: F.aggregate(of, F.array(F.lit(0)), lambda so_far, part: F.array_append(so_far, F.element_at(so_far, -1) + part["to"]))
    joined = lambda parts: F.flatten(F.zip_with(parts, F.slice(starts(parts), 1, F.size(parts)), moved))
    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) == 0, nothing["spans"]).otherwise(
        _with(hits(found), lambda all_: _with(cut(all_), joined))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ledger(spark, path: str) -> DataFrame:
    """What earlier scans found, once per content and rule version."""
    try:
        return spark.read.schema(_LEDGER).parquet(path).dropDuplicates(["content", "kind", "version"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: str | None = None) -> DataFrame:
    """(doc_id, content, spans) for every row of ``docs``, which has ``doc_id``
    and ``text``; ``spans`` are (start, kind, end) by start, then in the order of
    ``rules``, with ``kind`` counted from 0.

    ``ledger`` names a folder kept between runs: contents that it holds under a
    rule's present version are not scanned again, and new findings are added.
    Without it every content is scanned, once.

    A null text counts as empty and has no spans. Repeated rows each return
    their findings. An empty table gives an empty frame. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    contents = versions.groupBy("content").agg(F.any_value("text").alias("text"))
    wanted = {r.kind: r.version for r in rules}
    if ledger:
        known = _ledger(spark, ledger).groupBy("content").agg(
            F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        contents = contents.join(known, "content", "left")
    else:
        contents = contents.withColumn("seen", F.lit(None).cast("array<string>"))
    due = {r.kind: ~F.coalesce(F.array_contains("seen", f"{r.kind}:{r.version}"), F.lit(False)) for r in rules}
    scans = F.filter(F.array(*[F.when(due[r.kind], F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("text"), r).alias("spans")))
        for r in rules]), lambda scan: scan.isNotNull())
    scanned = contents.select("content", F.explode(scans).alias("scan")).select("content", "scan.*")
    if ledger:
        scanned.write.mode("append").parquet(ledger)
        entries = _ledger(spark, ledger)
    else:
        entries = stored(scanned, "ledger")
    number = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    found = (entries.filter((F.size("spans") > 0) & (F.col("version") == F.create_map(
        *[F.lit(x) for r in wanted.items() for x in r])[F.col("kind")]))
        .select("content", F.explode("spans").alias("span"), number[F.col("kind")].alias("kind"))
        .groupBy("content").agg(F.sort_array(F.collect_list(F.struct("span.start", "kind", "span.end"))).alias("spans")))
    return versions.select("doc_id", "content").join(found, "content", "left").select("doc_id", "content", "spans")
