"""Text quality by the votes of the nearest labelled documents.

A text is described by the share of each pair of neighbouring bytes, by word
lengths and by how often words repeat at once. Latent-semantic analysis of the
labelled texts reduces these terms to a few dimensions. A document's score is the
mean label of its nearest labelled texts, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.shingles import Words, words_of

PAIRS, LENGTHS, REPEATS = 1024, 32, 8
TERMS = PAIRS + LENGTHS + REPEATS


class Voters(NamedTuple):
    """Labelled texts in latent-semantic space: ``vectors`` have length 1 and
    ``labels`` are 0 or 1; a text's terms less ``mean`` times ``axes`` is its
    vector."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def terms_of(words: Words) -> np.ndarray:
    """A row of term weights for every text: square roots of shares."""
    n = len(words.offsets) - 1
    data = words.data.astype(np.uint32)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    code = (data[:-1] << np.uint32(8) | data[1:]) * np.uint32(2654435761) >> np.uint32(22)
    inner = text[:-1] == text[1:]
    parts = [np.bincount(text[:-1][inner] * PAIRS + code[inner], minlength=n * PAIRS).reshape(n, PAIRS)]
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    length = np.minimum(words.ends - words.starts, LENGTHS) - 1
    parts.append(np.bincount(owner * LENGTHS + length, minlength=n * LENGTHS).reshape(n, LENGTHS))
    again = np.zeros((n, REPEATS), np.int64)
    for back in range(1, REPEATS):
        same = (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
        again[:, back] = np.bincount(owner[back:][same], minlength=n)
    again[:, 0] = np.maximum(np.diff(words.offsets) - again[:, 1:].sum(axis=1), 0)
    parts.append(again)
    return np.hstack([np.sqrt(p / np.maximum(p.sum(axis=1, keepdims=True), 1)) for p in parts]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            rows = terms_of(words)
            yield pa.RecordBatch.from_arrays([batch["label"].slice(words.first, len(rows)),
                                              pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "terms"])


def fit_voters(docs: DataFrame, labels: DataFrame, most: int = 4000, dimensions: int = 48) -> Voters:
    """Voters from (doc_id, text) and (doc_id, label).

    At most ``most`` labelled documents vote, drawn evenly by a hash of their ids,
    so that all of them can be sent to every task. Null ids and labels are left
    out. Without any labelled document the vote is even.
    """
    usable = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("text", F.col("label").cast("int").alias("label")).mapInArrow(_weigh, "label int, terms binary").toArrow())
    if not rows.num_rows:
        return Voters(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((2, 1), np.float32), np.array([0.0, 1.0]))
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    # The order in which tasks return rows must not matter.
    order = np.lexsort(terms[:, :64].T)
    terms, known = terms[order], rows["label"].to_numpy()[order].astype(float)
    mean = terms.mean(axis=0)
    _, axes = np.linalg.eigh((terms - mean).T @ (terms - mean))
    axes = axes[:, -dimensions:]
    return Voters(mean, axes, _unit((terms - mean) @ axes), known)


def _votes(words: Words, voters: Voters, neighbours: int) -> np.ndarray:
    """The weighted mean label of each text's nearest voters."""
    k = min(neighbours, len(voters.labels))
    likeness = _unit((terms_of(words) - voters.mean) @ voters.axes) @ voters.vectors.T
    near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(likeness, near, axis=1), 1e-6).astype(float) ** 4
    return np.clip((weight * voters.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def score_documents(docs: DataFrame, voters: Voters, neighbours: int = 25) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, which has ``doc_id`` and
    ``text``; ``score`` is between 0 and 1, higher for texts like those labelled 1.

    A null or empty text is scored as a text without terms. Repeated rows are all
    returned. An empty table gives an empty frame. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                score = _votes(words, sent.value, neighbours)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(words.first, len(score)), pa.array(score)],
                                                 ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(vote, "doc_id long, score double"))


def good_documents(docs: DataFrame, voters: Voters, least: float, neighbours: int = 25) -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` or more, columns as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_votes(words, sent.value, neighbours) for words in words_of(batch["text"])]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))

    return docs.mapInArrow(keep, docs.schema)
