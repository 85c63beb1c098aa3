"""Near-copies of documents by fast similarity sketching.

A sketch has ``BINS`` coordinates. In the first rounds every shingle is hashed
to one bin and a value; later rounds send all shingles to one bin each. A bin
keeps the smallest value of the earliest round that reached it, so that every
coordinate is filled, two sets agree in a coordinate with the probability of
their Jaccard similarity, and one or two rounds do for most texts.

Sets that share a band of coordinates are compared in full: first with a few
central ones, which joins most families, then every pair that could still join
two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.filters import rows_in
from reviewlake.llm.links import band_members, central_pairs, components, merged, remaining_pairs, verified
from reviewlake.llm.shingles import distinct_per_text, mixed, shingles_of, words_of
from reviewlake.llm.tables import stored

# The first coordinates make 24 bands of 5: sets with a similarity of 0.8 share a
# band with probability 0.9999, of 0.85 with 0.999999. All of them estimate the
# similarity with a standard deviation of 0.02.
BINS, BANDED, BAND = 480, 120, 5
_EMPTY = np.uint64((1 << 64) - 1)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, 2 * BINS + 2, dtype=np.uint64)


def sketches_of(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``BINS`` coordinates for every set; empty sets stay unfilled."""
    n_sets = len(offsets) - 1
    bins = np.full((n_sets, BINS), _EMPTY, np.uint64)
    flat = bins.reshape(-1)
    owner = np.repeat(np.arange(n_sets), np.diff(offsets))
    for turn in range(2 * BINS):
        if not len(hashes):
            break
        drawn = mixed(hashes ^ _SEEDS[turn])
        at = ((drawn >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + at, np.uint64(turn << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        open_sets = (bins == _EMPTY).any(axis=1)[owner]
        hashes, owner = hashes[open_sets], owner[open_sets]
    return bins


def bands_of(bins: np.ndarray, band: int) -> np.ndarray:
    """One 64-bit key per band of ``band`` coordinates for every row."""
    groups = bins.reshape(len(bins), -1, band)
    keys = np.arange(1, groups.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(bins), 1), np.uint64)
    for i in range(band):
        keys = mixed(keys ^ groups[:, :, i]) * np.uint64(0xD6E8FEB86659FD93)
    return keys.view(np.int64)


def marks_of(bins: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate, 32 coordinates to a 64-bit value."""
    bits = (mixed(bins) & np.uint64(3)).reshape(len(bins), -1, 32)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 2, dtype=np.uint64), axis=2).view(np.int64)


def most_apart(percent: int) -> int:
    """How many bits of their marks sets with a similarity of ``percent``
    hundredths may differ in: half of those of unequal coordinates, and 3.5
    standard deviations more."""
    unlike = 1 - percent / 100
    return int(BINS * unlike + 3.5 * (BINS * (1.5 * unlike - unlike ** 2)) ** 0.5)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                hashes, offsets = distinct_per_text(*shingles_of(words, width))
                bins = sketches_of(hashes, offsets)
                n = np.diff(offsets)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(words.first, len(n)), pa.array(n),
                    # Equal sets have equal sums of scrambled hashes.
                    pa.array(_sums(mixed(hashes ^ _SEEDS[-1]), offsets)), pa.array(_sums(mixed(hashes ^ _SEEDS[-2]), offsets)),
                    _lists(bands_of(bins[:, :BANDED], BAND)), _lists(marks_of(bins))], ["doc_id", "n", "set_a", "set_b", "bands", "marks"])
    return sketch


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``, which
    has ``doc_id`` and ``text``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more. ``component_id`` is the
    smallest ``doc_id`` reachable over links, and ``kept`` marks that document.

    A text with fewer words is one shingle. One without words, or a null text,
    has none and is linked with nothing. Rows without a ``doc_id`` are kept and
    linked with nothing. Rows that repeat a ``doc_id`` count as one document, as
    long as their texts agree. An empty table gives an empty frame. Other columns
    are ignored.
    """
    sketched = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch(width), "doc_id long, n long, set_a long, set_b long, bands array<long>, marks array<long>"), "sketches")
    filled = sketched.filter("n > 0 and doc_id is not null")
    # Equal sets are linked without a comparison: one of them stands for all.
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    chosen = stored(filled.join(sets.select("id").distinct(), filled["doc_id"] == F.col("id"), "left_semi")
                    .groupBy(F.col("doc_id").alias("id")).agg(*[F.first(c).alias(c) for c in ("n", "bands", "marks")]), "sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")

    def confirmed(pairs: DataFrame) -> DataFrame:
        met = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "met")
        return verified(pairs, stored(rows_in(texts, met).dropDuplicates(["id"]), "texts"), width, percent)

    members = band_members(chosen)
    first = stored(central_pairs(members, percent), "pairs")
    joined = components(confirmed(first))
    rest = stored(remaining_pairs(members, joined, first, chosen, BANDED // BAND, BINS // 32, percent, most_apart(percent)), "pairs")
    if not rest.isEmpty():
        joined = merged(joined, confirmed(rest))
    of_set = sets.join(joined, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    found = sketched.select("doc_id", "n", *[F.when(F.col("n") > 0, F.col(c)).alias(c) for c in ("set_a", "set_b")])
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (found.join(of_set, ["set_a", "set_b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` less all but one document of every group of near-copies.
    Of rows that repeat a ``doc_id`` with the same text, one stays."""
    gone = near_copies(docs, **options).filter("not kept").select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")
    repeated = stored(docs.filter("doc_id is not null").groupBy("doc_id", F.md5("text").alias("text")).agg(F.count(F.lit(1)).alias("n"))
                      .filter("n > 1").select(F.col("doc_id").alias("_id")).distinct(), "repeated")
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"] == repeated["_id"]
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
