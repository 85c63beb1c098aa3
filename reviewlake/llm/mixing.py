"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end on an axis of words,
which is cut into blocks of equal length. A schedule of slots deals out the
blocks: the golden-ratio sequence gives slot ``i`` a point in [0, 1), the
cumulative shares turn the point into a source, and the slot's rank within its
source names the block, pass after pass. Every stretch of the mix therefore
holds each source close to its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import WORD, n_chunks, stored, with_sum_before

# The golden ratio's fractional part times 2**32: multiples of it modulo 2**32
# spread evenly.
GOLDEN = 2654435769


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   min_passes: float, max_passes: float) -> DataFrame:
    """(source, source_size, target, number) for a frame of (source, size).

    Sources in code point order, null last, weigh ``weights``, repeating.
    Together they get ``share`` times all words, by weight, but each at least
    ``min_passes`` and at most ``max_passes`` times its own words; what that
    leaves over or takes away is shared by weight among the others.
    """
    w = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(totals.withColumn("number", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", w.cast("double")), "sources")
    low, high = F.col("source_size") * min_passes, F.col("source_size") * max_passes
    # A source takes weight * level words between its bounds; find the level at
    # which they add up, along the levels where some source meets a bound.
    bends = sources.select(F.explode(F.array(
        F.struct((low / F.col("weight")).alias("level"), F.col("weight").alias("turn")),
        F.struct((high / F.col("weight")).alias("level"), (-F.col("weight")).alias("turn")))).alias("b")).select("b.*")
    bends = bends.groupBy("level").agg(F.sum("turn").alias("turn"))
    line = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bends = (bends.withColumn("slope", F.sum("turn").over(line))
             .withColumn("gain", F.coalesce((F.col("level") - F.lag("level").over(Window.orderBy("level")))
                                            * F.lag("slope").over(Window.orderBy("level")), F.lit(0.0)))
             .withColumn("reached", F.sum("gain").over(line)))
    total, least = sources.agg(F.sum("source_size"), F.sum(low)).first()
    wanted = share * (total or 0) - (least or 0)
    at = bends.filter(F.col("reached") <= wanted).orderBy(F.desc("level")).first()
    level = 0.0 if at is None else at.level + ((wanted - at.reached) / at.slope if at.slope > 1e-9 else 0.0)
    return sources.select("source", "number", "source_size",
                          F.greatest(low, F.least(high, F.col("weight") * level)).cast("double").alias("target"))


def schedule(spark: SparkSession, quotas: DataFrame) -> DataFrame:
    """(slot, number, rank): a source for every slot, for a frame of
    (number, n_slots), each source getting exactly its number of slots.

    The few slots by which the sequence gives a source more than its number go
    to the sources that it leaves short.
    """
    n = quotas.agg(F.sum("n_slots")).first()[0] or 0
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = quotas.filter("n_slots > 0").select(
        "number", "n_slots", (F.sum("n_slots").over(upto) / F.lit(float(max(n, 1)))).alias("to"))
    shares = shares.withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("number")), F.lit(0.0)))
    # Few sources: their cumulative shares are looked up within 4096 equal cells.
    cells = shares.select("*", F.explode(F.sequence(
        F.floor(F.col("from") * 4096), F.least(F.lit(4095), F.floor(F.col("to") * 4096)))).alias("cell"))
    point = (F.pmod(F.col("id"), F.lit(1 << 31)) * GOLDEN % (1 << 32)) / float(1 << 32)
    drawn = (spark.range(n).select(F.col("id").alias("slot"), point.alias("point"))
             .withColumn("cell", F.floor(F.col("point") * 4096)).join(cells, "cell")
             .filter((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
             .select("slot", "number", "n_slots", F.lit(1).alias("one")))
    ranked = stored(with_sum_before(drawn, "number", F.floor(F.col("slot") / 50_000), [F.col("slot")], "one", "rank"),
                    "slots")
    within = ranked.filter("rank < n_slots").select("slot", "number", "rank")
    spare = (ranked.filter("rank >= n_slots")
             .select("slot", F.row_number().over(Window.orderBy("slot")).alias("place")))
    got = ranked.groupBy("number").agg(F.count(F.lit(1)).alias("got"))
    short = (quotas.join(got, "number", "left").fillna(0, ["got"]).filter("got < n_slots")
             .select("number", F.explode(F.expr("sequence(got, n_slots - 1)")).alias("rank"))
             .withColumn("place", F.row_number().over(Window.orderBy("number", "rank"))))
    return within.unionByName(spare.join(short, "place").drop("place"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                min_passes: float = 0.0, max_passes: float = 2.0, block_words: int = 4096,
                seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(plan, taken) for documents with ``doc_id``, ``text`` and ``source``.

    ``plan`` has a row per piece of a document in the mix: ``slot`` (place of
    its block in the mix), ``piece_at`` (its place within the block), ``doc_id``,
    ``first_word`` and ``n_words``. ``taken`` has a row per document: ``doc_id``,
    ``source``, ``size`` (its words), ``source_size``, ``target`` (its source's)
    and ``taken``, the words the mix takes from it with repeats.

    A document without text has no words and is never taken. A null source is a
    source of its own. Repeated rows count as documents of their own. An empty
    table gives empty frames. Other columns are ignored; the same rows give the
    same mix.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, share, min_passes, max_passes), "targets")
    chunks = n_chunks(sized.count())
    order = F.xxhash64(F.lit(seed), "doc_id")
    sources = targets.withColumnRenamed("source", "_source")
    laid = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    laid = laid.withColumn("_order", order)
    laid = stored(with_sum_before(laid, "number", F.pmod("_order", F.lit(chunks)), [F.col("_order"), F.col("doc_id"), F.col("size")],
                                  "size", "begin").withColumn("row", F.monotonically_increasing_id()), "laid")

    size, target = F.col("source_size"), F.col("target").cast("long")
    per_pass = F.ceil(size / block_words)
    last = F.ceil((target % size) / block_words)
    quotas = targets.filter("source_size > 0").select(
        "number", "source_size", target.alias("target"), per_pass.alias("per_pass"),
        (F.floor(target / size) * per_pass + last).cast("long").alias("n_slots"))
    turn, block = F.floor(F.col("rank") / F.col("per_pass")), F.col("rank") % F.col("per_pass")
    slots = (schedule(spark, quotas.select("number", "n_slots")).join(quotas.drop("n_slots"), "number")
             .select("slot", "number", block.alias("block"),
                     # The last slot of a source ends where its target does.
                     (F.col("target") - turn * F.col("source_size") - block * block_words).alias("room")))
    first, end = F.col("begin"), F.col("begin") + F.col("size")
    pieces = laid.filter("size > 0").select("row", "doc_id", "number", "begin", "size", F.explode(F.sequence(
        F.floor(first / block_words), F.floor((end - 1) / block_words))).alias("block"))
    start = F.greatest(first, F.col("block") * block_words)
    stop = F.least(end, (F.col("block") + 1) * block_words, F.col("block") * block_words + F.col("room"))
    plan = (pieces.join(slots, ["number", "block"])
            .select("row", "slot", (start - F.col("block") * block_words).alias("piece_at"), "doc_id",
                    (start - first).alias("first_word"), (stop - start).alias("n_words"))
            .filter("n_words > 0"))
    taken = (laid.join(plan.groupBy("row").agg(F.sum("n_words").alias("taken")), "row", "left")
             .select("doc_id", "source", "size", "source_size", "target",
                     F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return plan.drop("row"), taken


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mix as whole rows: each as often as the mix takes its
    words, to the nearest whole number, and at least once. Columns stay as they
    are."""
    _, taken = mix_sources(docs, min_passes=1.0, **options)
    times = taken.groupBy("doc_id").agg(F.max(F.greatest(F.lit(1), F.round(F.col("taken") / F.greatest("size", F.lit(1))))).cast("int").alias("times"))
    again = times.filter("times > 1").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return docs.join(again, docs["doc_id"] == again["doc_id"], "left").select(*[docs[c] for c in docs.columns])
