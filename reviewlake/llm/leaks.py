"""Benchmark passages in training texts, found by spaced seeds.

A seed is a few words at fixed places of a short stretch of text; the places
between them are ignored, so a seed still matches where those words were
replaced. Seeds of all benchmark items and documents are joined by hash, and the
words around every hit are compared one by one.

Items too short for a seed are looked for word by word: anywhere in a text from five
words on, and below that, where the words may be any phrase, as the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.filters import key_filter, may_hold
from reviewlake.llm.shingles import Words, mixed, words_of
from reviewlake.llm.tables import WORD, stored

#: The places that count within each stretch of eight words.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 7), (0, 1, 4, 5, 7))
SPAN = 8
#: Items of fewer words are only found where they are the whole text.
LEAST_INSIDE = 5
_BASE = np.uint64(0xD6E8FEB86659FD93)


def seeds_of(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, places) of each mask's seeds; no seed spans two texts."""
    ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
    places = np.flatnonzero(np.arange(len(words.hashes)) + SPAN <= ends)
    for number, mask in enumerate(MASKS, 1):
        seed = np.full(len(places), number, np.uint64)
        for at in mask:
            seed = (seed + words.hashes[places + at]) * _BASE
        yield mixed(seed), places


def short_seeds(words: Words, lengths: list[int], whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, places) of all stretches of each of ``lengths`` words, or only of those that
    are a whole text."""
    sizes = np.diff(words.offsets)
    ends = np.repeat(words.offsets[1:], sizes)
    for n in lengths:
        if whole or n < LEAST_INSIDE:
            places = words.offsets[:-1][sizes == n]
        else:
            places = np.flatnonzero(np.arange(len(words.hashes)) + n <= ends)
        seed = np.full(len(places), len(MASKS) + n, np.uint64)
        for at in range(n):
            seed = (seed + words.hashes[places + at]) * _BASE
        yield mixed(seed), places


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
            for seeds, places in chain(seeds_of(words), short_seeds(words, list(range(1, SPAN)), whole=True)):
                text = owner[places]
                yield pa.RecordBatch.from_arrays([
                    batch["item_id"].take(pa.array(text + words.first)), pa.array(seeds.view(np.int64)),
                    pa.array((places - words.offsets[text]).astype(np.int32))], ["item_id", "seed", "item_at"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            held = [words.hashes[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"].slice(words.first, len(held)), pa.array(held, pa.binary())],
                                             ["item_id", "item_words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = 12, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_word, item_word, n_words, n_equal): the best overlap
    of every document with every benchmark item that it holds a passage of.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. A passage is ``overlap`` words in a row (the whole item, if that is
    shorter) of which ``percent`` hundredths or more are equal, place by place.

    Items under eight words must be met without a difference, and those under five
    words must be the whole text. Null and empty texts hold no passage. Null ids
    are left out. Repeated rows count once. Empty tables give an empty frame.
    Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null").dropDuplicates(["item_id"])
    seeds = stored(items.mapInArrow(_item_seeds, "item_id long, seed long, item_at int"), "seeds")
    n_words = F.regexp_count("text", F.lit(WORD))
    lengths = sorted(r.n for r in items.select(n_words.alias("n")).filter(F.col("n").between(1, SPAN - 1)).distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(key_filter(seeds.select("seed")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                found, at = [], []
                for hashes, places in chain(seeds_of(words), short_seeds(words, lengths, whole=False)):
                    hit = may_hold(known.value, hashes)
                    found.append(hashes[hit])
                    at.append(places[hit])
                found, at = np.concatenate(found), np.concatenate(at)
                text = np.searchsorted(words.offsets, at, side="right") - 1
                for t in np.unique(text):
                    begin, end = words.offsets[t], words.offsets[t + 1]
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].slice(words.first + int(t), 1), pa.array([words.hashes[begin:end].tobytes()], pa.binary()),
                        pa.array([[{"seed": int(s), "at": int(a - begin)} for s, a in
                                   zip(found[text == t].view(np.int64), at[text == t])]],
                                 pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))], ["doc_id", "words", "hits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item, shift, words, item_words in zip(*[batch[c].to_pylist() for c in ("doc_id", "item_id", "shift", "words", "item_words")]):
                x, y = np.frombuffer(words, np.uint64), np.frombuffer(item_words, np.uint64)
                begin = max(0, -shift)
                end = min(len(y), len(x) - shift)
                equal = np.concatenate([[0], np.cumsum(x[begin + shift:end + shift] == y[begin:end])])
                span = min(overlap, len(y))
                if end - begin < span:
                    continue
                good = np.flatnonzero((equal[span:] - equal[:-span]) * 100 >= span * percent)
                if len(good):
                    a, b = int(good[0]), int(good[-1]) + span
                    rows.append((doc, item, begin + a + shift, begin + a, b - a, int(equal[b] - equal[a])))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "first_word", "item_word", "n_words", "n_equal"])

    probed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
                    .mapInArrow(probe, "doc_id long, words binary, hits array<struct<seed: long, at: int>>"), "probed")
    hits = (probed.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*").join(seeds, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    texts = probed.select("doc_id", "words").dropDuplicates(["doc_id"])
    words = items.mapInArrow(_item_words, "item_id long, item_words binary")
    row = F.struct("n_equal", -F.col("first_word"), "item_word", "n_words")
    return (hits.join(texts, "doc_id").join(words, "item_id").select("doc_id", "item_id", "shift", "words", "item_words")
            .mapInArrow(compare, "doc_id long, item_id long, first_word long, item_word long, n_words long, n_equal long")
            .groupBy("doc_id", "item_id").agg(F.max(row).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.item_word", "best.n_words", "best.n_equal"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose texts hold no benchmark passage, with all their columns.
    Rows without text or ``doc_id`` stay."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leaked"], "left_anti")
