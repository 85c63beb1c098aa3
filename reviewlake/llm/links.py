"""Verified links between similar texts, and the components they form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.shingles import distinct_per_text, shingles_of, words_of
from reviewlake.llm.tables import stored

# Members of a group that all others are compared with first.
MIDDLES = 2
# Groups with several components are compared in blocks of about this many members.
BLOCK = 1000


def band_members(sketches: DataFrame) -> DataFrame:
    """(key, id, n, met) for (id, n, bands): every set under each band key that it
    shares with others, and how many share it. Ids are unique."""
    keys = sketches.select("id", "n", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("met")).filter("met > 1")
    return stored(keys.join(shared, "key"), "band-members")


def _near_sizes(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def central_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) with a < b to compare first, for the members of band groups.

    Every member is compared with a few of its group, those that meet most sets
    over all their bands: they lie in the middle of a family of edited copies. So a
    group gives rows in proportion to its size, however large, and most families
    become one component. ``remaining_pairs`` settles the others.
    """
    middle = members.groupBy("id").agg(F.sum("met").alias("central"))
    one = F.struct("id", "n")
    part = F.pmod(F.xxhash64("id"), F.lit(MIDDLES))
    chosen = members.join(middle, "id").groupBy("key").agg(F.array(
        *[F.max_by(one, F.when(part == i, F.struct("central", "id"))) for i in range(MIDDLES)]).alias("chosen"))
    pairs = (members.join(chosen, "key").select("id", "n", F.explode("chosen").alias("to"))
             .filter((F.col("id") != F.col("to.id")) & _near_sizes("n", "to.n", percent)))
    return pairs.select(F.least("id", "to.id").alias("a"), F.greatest("id", "to.id").alias("b")).distinct()


def remaining_pairs(members: DataFrame, joined: DataFrame, done: DataFrame, sketches: DataFrame,
                    n_bands: int, n_marks: int, percent: int, most_apart: int) -> DataFrame:
    """(a, b) with a < b: all pairs that share a band, lie in different components
    of ``joined`` and were not compared in ``done``.

    Only these can still change a component. ``sketches`` has (id, bands, marks),
    with a few bits of every coordinate in ``marks``; pairs that differ in more than ``most_apart`` of them are too
    unlike. Members outside a group's largest component meet the whole group block by
    block, so no task holds a large group.
    """
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("held"))
    groups = (parts.groupBy("key").agg(F.max_by("component", F.struct("held", "component")).alias("largest"), F.sum("held").alias("all"),
                                       F.max("held").alias("most")).filter("most < all")
              .select("key", "largest", F.ceil(F.col("all") / BLOCK).alias("blocks"),
                      F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("outer_blocks")))
    open_ = stored(placed.select("key", "id", "n", "component").join(groups, "key").join(sketches.select("id", "bands", "marks"), "id"), "open-groups")

    def side(name: str, blocks: str, others: str) -> list[Column]:
        return ["key", F.pmod(F.xxhash64("id"), F.col(blocks)).alias(f"{name}_block"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(f"{others}_at"),
                *[F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "component", "bands", "marks", "largest")]]

    outer = open_.filter("component != largest").select(*side("x", "outer_blocks", "blocks"))
    whole = open_.select(*side("y", "blocks", "outer_blocks"))
    apart = sum((F.bit_count(F.col("x_marks")[i].bitwiseXOR(F.col("y_marks")[i])) for i in range(n_marks)), F.lit(0))
    # Pairs that share several bands are told once, under the first.
    first = F.coalesce(*[F.when(F.col("x_bands")[i] == F.col("y_bands")[i], F.col("x_bands")[i]) for i in range(n_bands)])
    # Two outer members meet twice; one of the meetings will do.
    once = (F.col("y_component") == F.col("y_largest")) | (F.col("x_id") < F.col("y_id"))
    met = outer.join(whole, (outer["key"] == whole["key"]) & (F.col("x_block") == F.col("outer_blocks_at"))
                     & (F.col("blocks_at") == F.col("y_block")) & (F.col("x_component") != F.col("y_component")) & once
                     & _near_sizes("x_n", "y_n", percent) & (apart <= most_apart)
                     & (first == outer["key"]))
    pairs = met.select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")).distinct()
    return pairs.join(done, ["a", "b"], "left_anti")


def _likeness(width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(texts: pa.Array) -> list[np.ndarray]:
            out = []
            for words in words_of(texts):
                hashes, offsets = distinct_per_text(*shingles_of(words, width))
                out += np.split(hashes, offsets[1:-1])
            return out
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                common, union = [], []
                for x, y in zip(sets(batch["text_a"]), sets(batch["text_b"])):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    common.append(both)
                    union.append(len(x) + len(y) - both)
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(common, pa.int64()),
                                                  pa.array(union, pa.int64())], ["a", "b", "common", "union"])
    return compare


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full shingle sets have a Jaccard similarity
    of ``percent`` or more, with ``common`` and ``union``. ``texts`` is (id, text)
    with unique ids."""
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return (both.select("a", "b", "text_a", "text_b")
            .mapInArrow(_likeness(width), "a long, b long, common long, union long")
            .filter(F.col("common") * 100 >= F.col("union") * percent))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is the
    smallest id that can be reached. Every round looks at all neighbours and
    then at the label's own label, so long chains shrink by halves."""
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("to")).select(
        F.col("a").alias("id"), F.least("a", "to").alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "id"))
        closer = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        ahead = labels.select(F.col("id").alias("via"), F.col("component").alias("next"))
        step = stored(closer.join(ahead, "via").select("id", "old", F.least("via", "next").alias("component")), "labels")
        moved = step.filter("component < old").limit(1).count()
        labels = step.drop("old")
        if not moved:
            return labels


def merged(joined: DataFrame, links: DataFrame) -> DataFrame:
    """``joined`` (id, component) after adding ``links`` (a, b) between components."""
    def ends(name: str) -> DataFrame:
        return joined.select(F.col("id").alias(name), F.col("component").alias(f"to_{name}"))
    between = (links.select("a", "b").join(ends("a"), "a", "left").join(ends("b"), "b", "left")
               .select(F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b")))
    moved = components(between)
    new = moved.select(F.col("id").alias("component"), F.col("component").alias("to"))
    kept = joined.join(new, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return stored(kept.unionByName(moved.join(joined, "id", "left_anti")), "merged")
