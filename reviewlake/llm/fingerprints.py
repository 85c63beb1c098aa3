"""MinHash fingerprints of documents.

Every permutation is a universal hash function over the document's word shingles,
worked out in numpy for a run of texts at once; the fingerprint holds the smallest
value of each. Two fingerprints agree in a share of places that estimates the
Jaccard similarity of the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.links import band_members, central_pairs, components, remaining_pairs, verified
from reviewlake.llm.near_copies import bands_of, marks_of
from reviewlake.llm.shingles import shingles_of, words_of
from reviewlake.llm.tables import n_chunks, stored

PERMUTATIONS, WIDTH, BAND = 128, 5, 4
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = np.random.default_rng(4).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def fingerprints_of(texts: pa.Array) -> np.ndarray:
    """A row of ``PERMUTATIONS`` 16-bit values for every text; texts without
    words have the largest value everywhere."""
    rows = [np.zeros((0, PERMUTATIONS), np.uint16)]
    for words in words_of(texts):
        hashes, offsets = shingles_of(words, WIDTH)
        filled = np.flatnonzero(np.diff(offsets))
        out = np.full((len(offsets) - 1, PERMUTATIONS), 0xFFFF, np.uint16)
        if len(filled):
            for i in range(PERMUTATIONS):
                least = np.minimum.reduceat(hashes * _FACTORS[i] + _SHIFTS[i], offsets[filled])
                out[filled, i] = least >> np.uint64(48)
        rows.append(out)
    return np.concatenate(rows)


def _told(rows: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(r.tobytes()).decode() for r in rows], pa.string())


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of rows (tail, doc_id, text) and of their edited texts. Each
    row's next document is the next row; a ``tail`` only serves the row before."""
    kept = None
    for batch in batches:
        batch = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks().to_batches()
        if not batch:
            continue
        batch = batch[0]
        kept = batch.slice(batch.num_rows - 1)
        texts = [t or "" for t in batch["text"].to_pylist()]
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, texts[1:])]
        own, new = fingerprints_of(batch["text"]), fingerprints_of(pa.array(edited, pa.large_string()))
        rows = np.flatnonzero(~np.asarray(batch["tail"].to_pylist()[:-1], dtype=bool))
        after, before, new = own[1:][rows], own[:-1][rows], new[rows]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(rows)), pa.array([len(texts[i]) for i in rows], pa.int64()),
            pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in rows], pa.string()),
            _told(before), _told(new), pa.array((before == new).mean(axis=1)), pa.array((before == after).mean(axis=1))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame, per_task: int = 5000) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next) for every row of ``docs``.

    A document's edited text has its last ``n_chars // 2`` characters replaced by
    the first as many of the next document by ``doc_id``; the last document's next
    is the first. ``near_edited`` and ``near_next`` are the likeness, 0 to 1, of its
    fingerprint to those of its edited text and of the next document.

    A null text counts as empty; two texts without words are alike. Rows without
    an id come first, and rows that repeat one follow each other by text. An empty
    table gives an empty frame. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    n = n_chunks(rows.count(), per_task)
    cuts = rows.select(place.alias("place")).approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    ranges = Bucketizer(splits=[-float("inf"), *sorted({0.0, *cuts}), float("inf")], inputCol="place", outputCol="range")
    dealt = ranges.transform(rows.withColumn("place", place))
    # The first document of a range also closes the range before it.
    firsts = dealt.groupBy("range").agg(F.min("place").alias("first"))
    in_turn = Window.orderBy("range")
    firsts = stored(firsts.select("first", F.coalesce(F.lag("range").over(in_turn), F.max("range").over(
        in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before")), "ranges")
    twice = F.when(F.col("before").isNull(), F.array(F.struct("range", F.lit(False).alias("tail")))).otherwise(
        F.array(F.struct("range", F.lit(False).alias("tail")), F.struct(F.col("before").alias("range"), F.lit(True).alias("tail"))))
    return (dealt.join(F.broadcast(firsts), F.col("place") == F.col("first"), "left")
            .select(F.explode(twice).alias("in"), "doc_id", "text").select("in.*", "doc_id", "text")
            .repartition(len(cuts) + 2, "range").sortWithinPartitions("range", "tail", F.col("doc_id").asc_nulls_first(), "text")
            .select("tail", "doc_id", "text")
            .mapInArrow(_fingerprint, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double"))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = fingerprints_of(batch["text"]).astype(np.uint64)
        sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(shingles_of(w, WIDTH)[1]) for w in words_of(batch["text"])]])
        keys, marks = bands_of(found, BAND), marks_of(found)
        filled = pa.array(sizes > 0)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes), pa.array(list(keys), pa.list_(pa.int64())),
                                          pa.array(list(marks), pa.list_(pa.int64()))], ["id", "n", "bands", "marks"]).filter(filled)


def similar_pairs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(a, b, common, union): documents whose fingerprints share a band and whose
    shingle sets have a Jaccard similarity of ``percent`` hundredths or more.
    Large groups of alike texts are linked through a few members, not pair by
    pair; every pair that could still join two components is compared. Null ids and texts without words have no partners."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null").dropDuplicates(["id"])
    # Sizes count repeated shingles here, so they rule nothing out.
    banded = stored(texts.mapInArrow(_bands, "id long, n long, bands array<long>, marks array<long>").withColumn("n", F.lit(1)), "banded")
    members = band_members(banded)
    first = stored(central_pairs(members, percent), "pairs")
    links = stored(verified(first, texts, WIDTH, percent), "links")
    # Marks have two bits a place, so no pair is ruled out by them either.
    rest = stored(remaining_pairs(members, components(links), first, banded, PERMUTATIONS // BAND, PERMUTATIONS // 32, percent,
                                  2 * PERMUTATIONS), "pairs")
    return links.unionByName(verified(rest, texts, WIDTH, percent))
