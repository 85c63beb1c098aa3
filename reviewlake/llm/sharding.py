"""Balanced label propagation: linked documents gather in shards of equal size.

Equal texts form groups that move as a whole. Texts that share some of their smallest
shingle hashes, as near-copies do, are linked. Every group starts in a shard drawn by
hash; then, round after round, groups wish for the shard that holds most of their
neighbours, and as many move as that shard has room for. So links come to lie within
shards while sizes stay even.

At the end each group stays in its shard while there is room; groups that find it full
are dealt, whole again, to shards with room left. Groups that take up much of a shard are
placed before all others. Documents without links come last and bring the shards to the
same size, since they cut nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.shingles import mixed, shingles_of, words_of
from reviewlake.llm.tables import n_chunks, stored, with_sum_before

# Groups of more than this share of a shard are packed one by one; there are at
# most a hundred for each shard, whatever the number of documents.
LARGE_SHARE = 0.01

# Texts with four fifths of their five-word shingles in common share one of four smallest
# hashes with a probability of 0.998.
SHINGLE = 5
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, 4, dtype=np.uint64)
# A shingle that very many texts share is spread over so many tasks.
SALTS = 16


def _smallest_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            hashes, offsets = shingles_of(words, SHINGLE)
            filled = np.flatnonzero(np.diff(offsets))
            for seed in _SEEDS if len(filled) else ():
                least = np.minimum.reduceat(mixed(hashes ^ seed), offsets[filled])
                yield pa.RecordBatch.from_arrays([batch["group"].take(pa.array(filled + words.first)), pa.array(least.view(np.int64))],
                                                 ["group", "key"])


def text_links(docs: DataFrame, group: Column) -> DataFrame:
    """(group, key): groups with the same key have texts that are likely alike. Keys that
    only one group has are left out."""
    keys = stored(docs.select(group.cast("string").alias("group"), "text").filter("group is not null and text is not null")
                  .mapInArrow(_smallest_hashes, "group string, key long").distinct(), "keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    return stored(keys.join(shared, "key", "left_semi"), "links")


def propagated(groups: DataFrame, links: DataFrame, n_shards: int, capacity: float, rounds: int, slack: float) -> DataFrame:
    """``groups`` (group, size, shard) after ``rounds`` rounds of moves towards neighbours.

    A neighbour counts for as much as its key has groups besides this one, so that a phrase
    in very many texts pulls no more than one in two. In a round each group may move with
    even odds, since two neighbours would else trade places for ever. If more bytes want to
    enter a shard than leave it and find room, groups drawn by hash stay where they are.
    """
    salt = F.pmod(F.xxhash64("group"), F.lit(SALTS))
    for turn in range(rounds):
        members = links.join(groups, "group")
        held = members.groupBy("key", F.col("shard").alias("to")).agg(F.count(F.lit(1)).alias("n"))
        held = (held.withColumn("others", F.sum("n").over(Window.partitionBy("key")) - 1)
                .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
        pull = F.sum((F.col("n") - (F.col("to") == F.col("shard")).cast("int")) / F.col("others"))
        pulls = (members.withColumn("salt", salt).join(held, ["key", "salt"]).groupBy("group", "shard", "to").agg(pull.alias("pull")))
        # Of equally good shards the present one is best.
        wishes = pulls.groupBy(F.col("group").alias("_group")).agg(
            F.max_by("to", F.struct(F.round("pull", 6), F.col("to") == F.col("shard"), F.xxhash64("group", "to"))).alias("wish"))
        may_move = F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(2)) == 0
        wished = stored(groups.join(wishes, F.col("group") == F.col("_group"), "left").drop("_group")
                        .withColumn("wish", F.when(may_move, F.col("wish"))).withColumn("wish", F.coalesce("wish", "shard")), "wishes")
        load, enter, leave = Counter(), Counter(), Counter()
        for r in wished.groupBy("shard", "wish").agg(F.sum("size").alias("size")).collect():
            load[r.shard] += r.size
            if r.wish != r.shard:
                enter[r.wish] += r.size
                leave[r.shard] += r.size
        if not enter:
            break
        room = [max(0.0, capacity * (1 + slack) - load[s]) + min(enter[s], leave[s]) for s in range(n_shards)]
        odds = _number_at([min(1.0, room[s] / max(1, enter[s])) for s in range(n_shards)], "wish")
        drawn = F.pmod(F.xxhash64(F.lit(turn), "group"), F.lit(1 << 20)) / float(1 << 20)
        groups = wished.select("group", "size", F.when(drawn < odds, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return groups


def _number_at(values: list[float], shard: str) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col(shard) + 1)


def _packed(groups: list[tuple[str, int]], capacity: float, n_shards: int, spare: float,
            choose: Callable) -> tuple[float, list[float], list[tuple[str, list[float], list[int]]]]:
    """(bytes of groups cut although a shard could hold them, room left, places),
    largest groups first. A place names the group's shards and where in the group
    each one's part ends."""
    room, cut, places = [capacity] * n_shards, 0.0, []
    for group, size in groups:
        fits = [s for s in range(n_shards) if room[s] >= size]
        if not fits and size <= capacity:
            fits = [s for s in range(n_shards) if room[s] + spare >= size]
        if fits:
            parts = [(choose(fits, key=lambda s: room[s]), size)]
        else:
            cut += size if size <= capacity else 0
            parts, left = [], size
            for s in sorted(range(n_shards), key=lambda s: -room[s]):
                if left > 0 and room[s] > 0:
                    parts.append((s, min(left, room[s])))
                    left -= parts[-1][1]
        for s, part in parts:
            room[s] -= part
        places.append((group, [float(end) for end in accumulate(p for _, p in parts)], [s for s, _ in parts]))
    return cut, room, places


def _dealt(rows: DataFrame, key: str, chunks: int, room: list[float]) -> DataFrame:
    """Set ``shard`` so that shards get rows in proportion to their room."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    free = [max(0.0, r) for r in room]
    ends = [end * total / (sum(free) or 1.0) for end in accumulate(free)]
    lined = with_sum_before(rows.withColumn("all", F.lit(0)), "all", F.pmod(F.xxhash64(key), F.lit(chunks)),
                            [F.xxhash64(key), F.col(key)], "size", "before")
    return lined.withColumn("shard", _part_at(F.array(*map(F.lit, ends)))).drop("all", "before")


def _part_at(ends: Column) -> Column:
    """Which part holds the middle of a row that has ``before`` bytes ahead of it."""
    at = F.col("before") + F.col("size") / 2
    return F.least(F.size(ends) - 1, F.size(F.filter(ends, lambda end: end <= at))).cast("int")


def shard_documents(docs: DataFrame, n_shards: int = 8, group: Column | None = None, slack: float = 0.05,
                    rounds: int = 6) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    Rows with the same ``group`` stay together; by default those are equal texts. Groups
    with similar texts gather in the same shard over ``rounds`` rounds of moves.
    ``size`` is the text's bytes in UTF-8 plus one, and shards hold nearly equal
    sums of it. ``slot`` numbers a shard's rows from 0 without gaps.

    All rows of a group are in one shard. Only a group larger than a shard is spread
    over several, as few as can hold it, and so is one that would make every shard
    exceed its share by more than ``slack``.

    A null group or null text links nothing (a null text has size 1 and a null
    checksum), nor does a text without words to other texts. Repeated rows are linked like others. An empty table gives an empty
    frame. Other columns are ignored.
    """
    group = F.md5("text") if group is None else group
    base = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), group.cast("string").alias("group"))
        .withColumn("row", F.monotonically_increasing_id()), "documents")
    total, count = base.agg(F.sum("size"), F.count(F.lit(1))).first()
    capacity, chunks = (total or 0) / n_shards, n_chunks(count)
    drawn = F.pmod(F.xxhash64("doc_id", "row"), F.lit(n_shards)).cast("int")
    links = text_links(docs, group)
    linked = links.select(F.col("group").alias("_linked")).distinct()
    held = (base.filter(F.col("group").isNotNull()).groupBy("group", drawn.alias("shard"))
            .agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("n")))
    groups = stored(held.groupBy("group").agg(
        F.sum("held").alias("size"), F.sum("n").alias("n"),
        F.max_by("shard", F.struct("held", F.xxhash64("group", "shard"))).alias("shard"))
        .join(linked, F.col("group") == F.col("_linked"), "left").filter("n > 1 or _linked is not null")
        .select("group", "size", "shard"), "groups")
    groups = propagated(groups, links, n_shards, capacity, rounds, slack).withColumnRenamed("shard", "wish")

    is_large = F.col("size") > capacity * LARGE_SHARE
    large = sorted(((r.group, r.size) for r in groups.filter(is_large).collect()), key=lambda g: (-g[1], g[0]))
    # The emptiest shard keeps the mix even; the fullest one that fits may cut less.
    _, room, places = min((_packed(large, capacity, n_shards, capacity * slack, choose) for choose in (max, min)), key=lambda p: p[0])
    places = docs.sparkSession.createDataFrame(places, "group string, ends array<double>, shards array<int>")

    small = stored(with_sum_before(groups.filter(~is_large), "wish", F.pmod(F.xxhash64("group"), F.lit(chunks)),
                                   [F.xxhash64("group"), F.col("group")], "size", "before")
                   .withColumn("stays", F.col("before") + F.col("size") <= _number_at(room, "wish")).drop("before"), "wishes")

    def less(room: list[float], placed: DataFrame) -> list[float]:
        taken = {r.shard: r.held for r in placed.groupBy("shard").agg(F.sum("size").alias("held")).collect()}
        return [r - taken.get(s, 0) for s, r in enumerate(room)]

    granted = small.filter("stays").select("group", "size", F.col("wish").alias("shard"))
    room = less(room, granted)
    others = stored(_dealt(small.filter("not stays").select("group", "size"), "group", chunks, room), "dealt-groups")
    room = less(room, others)

    kept = ["doc_id", "size", "text_crc32", "row"]
    rows = base.join(F.broadcast(places), "group", "left")
    whole = rows.filter(F.size("shards") == 1).select(*kept, F.col("shards")[0].alias("shard"))
    spread = with_sum_before(rows.filter(F.size("shards") > 1), "group", F.pmod(F.xxhash64("row"), F.lit(chunks)),
                             [F.xxhash64("row"), F.col("row")], "size", "before").select(*kept, _part_at(F.col("ends")).alias("shard"))
    rest = rows.filter(F.col("shards").isNull()).select(*kept, "group")
    of_group = granted.unionByName(others).select("group", "shard")
    met = stored(rest.filter(F.col("group").isNotNull()).join(of_group, "group", "left").select(*kept, "shard"), "met")
    free = met.filter("shard is null").select(*kept).unionByName(rest.filter(F.col("group").isNull()).select(*kept))
    final = stored(whole.unionByName(spread).unionByName(met.filter("shard is not null"))
                   .unionByName(_dealt(free, "row", chunks, room)).withColumn("one", F.lit(1)), "placed")
    return (with_sum_before(final, "shard", F.pmod(F.xxhash64("row"), F.lit(chunks)),
                            [F.xxhash64("row"), F.col("row")], "one", "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))
