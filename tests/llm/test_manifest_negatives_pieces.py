"""Dataset manifests, hard negatives and text encoding against plain Python. All rows
are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import manifest, negatives, pieces


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(level):
    """(top digest, per leaf the digests before and after its ancestors), by the book."""
    places, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, place in enumerate(places):
            start = place // 3 * 3
            proofs[i].append(("".join(level[start:place]), "".join(level[place + 1:start + 3])))
            places[i] = place // 3
        level = [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def test_manifest_equals_hashing_by_the_book(spark):
    # One large source of three buckets of levels' worth of rows, some small ones, a null one.
    sources = ["a"] * 2200 + ["b"] * 4 + ["é"] + [None] * 3
    rows = [(i, s, None if i % 50 == 0 else f"text\n{i}", "x", 1) for i, s in enumerate(sources)]
    rows += rows[5:7]  # repeated rows have places of their own
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string, n int")
    leaves = docs.select("doc_id", "source", "tree", "n", manifest.digest_of("doc_id", "text").alias("leaf"))
    got = manifest.with_proofs(leaves).collect()

    own = lambda r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])])
    groups = [sorted((r[0], own(r)) for r in rows if r[1] == s) for s in (None, "a", "b", "é")]
    trees = [tree_of([leaf for _, leaf in g]) for g in groups]
    root, above = tree_of([top for top, _ in trees])
    want = sorted((doc_id, leaf, top, root, proof + up) for g, (top, proofs), up in zip(groups, trees, above)
                  for (doc_id, leaf), proof in zip(g, proofs))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) == want
    assert {(r.tree, r.n) for r in got} == {("x", 1)}


def test_manifest_tells_changed_rows(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "cast(id % 3 as string) as source", "concat('t', id) as text")
    leaves = docs.select("doc_id", "source", manifest.digest_of("text").alias("leaf"),
                         manifest.digest_of(F.when(F.col("doc_id") == 7, F.lit("t8")).otherwise(F.col("text"))).alias("now"))
    checked = manifest.with_proofs(leaves).withColumn("same", manifest.folded("now") == F.col("root"))
    assert [r.doc_id for r in checked.filter("not same").collect()] == [7]
    assert manifest.with_proofs(leaves.limit(0)).count() == 0
    one = manifest.with_proofs(leaves.filter("doc_id = 3")).first()
    assert one.leaf == one.subroot == one.root and one.proof == []


def best_by_hand(rows, anchors, positives=5, negatives_=3):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    size = max(len(r[2]) for r in rows)
    vectors = np.array([np.floor(256 * np.array(r[2] + [0.0] * (size - len(r[2])), np.float32).astype(float)) for r in rows]).astype(int)
    out = set()
    for i in (i for i, r in enumerate(rows) if r[0] in anchors):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for j in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            window = [k for k in order if labels[k] != labels[i] and 50 * scores[j] <= 100 * scores[k] <= 95 * scores[j]]
            out |= {(ids[i], ids[j], n + 1, ids[k], scores[j], scores[k]) for n, k in enumerate(window[:negatives_])}
    return out


VECTORS = "vec_id long, label int, embedding array<float>, leaf string, score int"


def test_hard_negatives_equal_comparing_all(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist()) for i in range(900)]
    rows += [(i, i % 3, rows[0][2]) for i in range(900, 1200)]  # one very common vector
    rows += [(1200, 1, rows[1][2][:5]), (1201, 1, []), (1202, 9, rows[3][2])]
    odd = [(1300, None, rows[1][2]), (1301, 1, None), (1302, 1, [1.0, None]), (1303, 1, [float("nan")]), (1304, 1, [float("inf")]), (None, 1, [1.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:3]], VECTORS)
    got = negatives.hard_negatives(table, F.col("vec_id") % 40 == 0).collect()
    want = best_by_hand(rows, {i for i in range(0, 1300, 40)})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_tree_leaves_out_only_what_cannot_score(spark):
    rng = np.random.default_rng(6)
    vectors = np.floor(256 * np.repeat(rng.normal(size=(40, 6)), 60, axis=0) + rng.normal(size=(2400, 6)))
    tree = negatives.build_tree(vectors)
    frame = spark.createDataFrame([(int(leaf), v.astype(np.float32).tobytes()) for leaf, v in zip(negatives.leaves_of(tree, vectors), vectors)],
                                  "leaf int, vector binary")
    negatives._measure(tree, frame, 6)
    scores = vectors @ vectors[:50].T
    low = np.sort(scores, axis=0)[-20]
    reach = negatives.within_reach(tree, vectors[:50], low, np.full(50, np.inf))
    leaf = negatives.leaves_of(tree, vectors)
    assert reach[np.nonzero(scores.T >= low[:, None])[0], leaf[np.nonzero(scores.T >= low[:, None])[1]]].all()
    assert reach.mean() < 0.5  # and it does leave out most of them


def test_anchors_sent_to_leaves_are_not_broadcast(spark):
    place, empty = ["cast(id as int) leaf", "0 piece"], "cast('' as binary)"
    blocks = spark.range(2).selectExpr(*place, *[f"{empty} {c}" for c in ("ids", "labels", "vectors")])
    sent = spark.range(2).selectExpr(*place, *[f"{empty} {c}" for c in ("asked_ids", "asked_labels", "asked_vectors", "lows", "highs")])
    plan = negatives._best(blocks, sent, 6, False, 3)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(table, F.col("vec_id") % 2 == 0).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_and_decoding_equal_the_library(spark, vocabulary):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_proto=vocabulary.model)
    rng = random.Random(3)
    parts = [*"  ▁ab \n\t\x00é漢🙂�", "the", "ing", "<s>", "<0x0A>", "    ", "ab" * 40, "Ａ", "é"]
    texts = [None, "", " ", "▁", "x" * 100_000, "a b " * 50_000] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in enumerate(texts)], "doc_id long, text string, ids string, checked boolean")
    rows = pieces.decode_texts(pieces.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) and all(r.checked for r in rows)
    for r in rows:
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)
    assert pieces.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_decoding_broken_bytes(vocabulary):
    high = vocabulary.byte_ids
    assert pieces.decode_ids([high[0xE6], high[0xBC], high[0x41]], vocabulary) == "��A"
    assert pieces.decode_ids([high[b] for b in "漢".encode()], vocabulary) == "漢"


def test_a_library_that_disagrees_is_told(vocabulary):
    class Other:
        def encode(self, texts, num_threads):
            return [[5] for _ in texts]
    _, _, agrees = pieces.encode_run(["the the", "", "ab"], vocabulary, pieces._Words(), Other())
    assert agrees.tolist() == [False, True, False]
