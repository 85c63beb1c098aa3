"""Hard negatives for training embeddings: for an anchor and each of its closest vectors
of the same label, the closest vectors of other labels that score well below it.

Vectors are kept in a multiway tree after the Geometric Near-neighbour Access Tree. A
node has several split points, and a vector goes to the nearest one, so hyperplanes part
the children. Each split point knows the range of its distances to all vectors of every
child. A window of scores is an annulus of distances around the anchor; a child is left
out if the ranges say that none of its vectors can lie within. What remains is compared
exactly, block by block, so the result is that of comparing everything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored

# The tree is built from at most this many vectors, drawn by a hash of their ids.
SAMPLED = 8192
SPLIT_POINTS, LEVELS = 8, 2
# Rows of a leaf that are compared at once, anchors compared with them at once, and
# rows of a leaf that share a task at most.
BLOCK_ROWS, ASKED_ROWS, PIECE_ROWS = 2048, 512, 1 << 18


@dataclass
class Node:
    """``children`` are numbers of nodes, or of leaves as -1 - leaf. ``low[i, j]`` and
    ``high[i, j]`` are the distances from split point i to the vectors of child j, and
    ``norms[:, j]`` their least and greatest squared length."""

    points: np.ndarray
    children: list[int]
    low: np.ndarray
    high: np.ndarray
    norms: np.ndarray


@dataclass
class SplitTree:
    nodes: list[Node]
    leaf_rows: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_tree(sample: np.ndarray) -> SplitTree:
    """Split points for vectors like those of ``sample``, as yet without ranges."""
    tree = SplitTree([], np.zeros(0, np.int64))
    leaves = 0

    def grow(rows: np.ndarray, level: int) -> int:
        nonlocal leaves
        chosen = [0]
        if level < LEVELS and len(rows) > SPLIT_POINTS ** 2:
            # Each further point is the one farthest from those chosen before.
            nearest = _distances(rows, rows[:1])[:, 0]
            while len(chosen) < SPLIT_POINTS and nearest.max() > 0:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            leaves += 1
            return -leaves
        k = len(chosen)
        node = Node(rows[chosen], [], np.full((k, k), np.inf), np.full((k, k), -np.inf), np.array([[np.inf], [-np.inf]]).repeat(k, 1))
        tree.nodes.append(node)
        number = len(tree.nodes) - 1
        child = _distances(rows, node.points).argmin(axis=1)
        node.children = [grow(rows[child == j], level + 1) for j in range(k)]
        return number

    if len(sample):
        grow(sample, 0)
    tree.leaf_rows = np.zeros(max(leaves, 1), np.int64)
    return tree


def _walk(tree: SplitTree, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(node, its rows of ``vectors``, their distances to its points, their child)."""
    waiting = [(0, np.arange(len(vectors)))] if tree.nodes else []
    while waiting:
        number, rows = waiting.pop()
        node = tree.nodes[number]
        away = _distances(vectors[rows], node.points)
        child = away.argmin(axis=1)
        yield number, rows, away, child
        waiting += [(c, rows[child == j]) for j, c in enumerate(node.children) if c >= 0 and (child == j).any()]


def leaves_of(tree: SplitTree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    leaf = np.zeros(len(vectors), np.int32)
    for number, rows, _, child in _walk(tree, vectors):
        to = np.array(tree.nodes[number].children)[child]
        leaf[rows[to < 0]] = -1 - to[to < 0]
    return leaf


def within_reach(tree: SplitTree, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which leaves (columns) can hold a vector whose inner product with an anchor (row)
    is between ``low`` and ``high``."""
    reach = np.zeros((len(anchors), len(tree.leaf_rows)), bool)
    if not tree.nodes:
        reach[:] = True
        return reach
    length = (anchors * anchors).sum(axis=1)
    waiting = [(0, np.arange(len(anchors)))]
    while waiting:
        number, rows = waiting.pop()
        node = tree.nodes[number]
        away = _distances(anchors[rows], node.points)
        slack = 1e-6 * (1 + np.sqrt(length[rows]) + away.max(axis=1))  # for rounding
        for j, child in enumerate(node.children):
            if node.norms[0, j] == np.inf:
                continue  # no vector went there
            # The annulus: |a - x|^2 = |a|^2 + |x|^2 - 2 a.x
            outer = length[rows] + node.norms[1, j] - 2 * low[rows]
            far = np.sqrt(np.maximum(outer, 0)) + slack
            near = np.sqrt(np.maximum(length[rows] + node.norms[0, j] - 2 * high[rows], 0)) - slack
            meets = ((away + far[:, None] >= node.low[:, j])
                     & (np.maximum(away - far[:, None], near[:, None] - away) <= node.high[:, j])).all(axis=1)
            meets &= (outer >= -slack) & (low[rows] <= high[rows])
            if child < 0:
                reach[rows[meets], -1 - child] = True
            elif meets.any():
                waiting.append((child, rows[meets]))
    return reach


def _matrix(column: pa.Array | list, width: int) -> np.ndarray:
    """Packed vectors as rows of exact whole numbers."""
    return np.frombuffer(b"".join(column if isinstance(column, list) else column.to_pylist()), np.float32).reshape(-1, width).astype(np.float64)


def _place(vectors: DataFrame, tree: SplitTree, width: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves_of(tree, _matrix(batch["vector"], width))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

    return vectors.mapInArrow(place, "leaf int, vec_id long, label int, vector binary, asked boolean")


def _measure(tree: SplitTree, placed: DataFrame, width: int) -> None:
    """Fill in the ranges and the rows of each leaf from all vectors. Only one row for
    each pair of split point and child reaches Spark's driver."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            length, found = (vectors * vectors).sum(axis=1), []
            for number, rows, away, child in _walk(tree, vectors):
                for j in np.unique(child).tolist():
                    held = away[child == j]
                    found += [(number, i, j, a, b) for i, (a, b) in enumerate(zip(held.min(axis=0).tolist(), held.max(axis=0).tolist()))]
                    held = length[rows[child == j]]
                    found.append((number, -1, j, float(held.min()), float(held.max())))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "point", "child", "low", "high"])

    ranges = (placed.select("vector").mapInArrow(measure, "node long, point long, child long, low double, high double")
              .groupBy("node", "point", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    for r in ranges.collect():
        node = tree.nodes[r.node]
        if r.point < 0:
            node.norms[:, r.child] = r.low, r.high
        else:
            node.low[r.point, r.child], node.high[r.point, r.child] = r.low, r.high
    for r in placed.groupBy("leaf").count().collect():
        tree.leaf_rows[r.leaf] = r["count"]


def _pieces(tree: SplitTree) -> np.ndarray:
    """In how many tasks the rows of each leaf are searched."""
    return np.maximum(1, -(-tree.leaf_rows // PIECE_ROWS))


def _packed(placed: DataFrame, tree: SplitTree) -> DataFrame:
    """Blocks of one leaf's rows by ascending id. The hash spreads a leaf that holds a
    large share of all rows over several tasks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tree)
        for batch in batches:
            leaf, ids = batch["leaf"].to_numpy(), batch["vec_id"].to_numpy()
            labels, vectors = batch["label"].to_numpy(), batch["vector"]
            edges = [0, *(np.flatnonzero(np.diff(leaf)) + 1).tolist(), len(leaf)]
            rows = [(i, min(i + BLOCK_ROWS, b)) for a, b in zip(edges, edges[1:]) for i in range(a, b, BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(leaf[a]) for a, _ in rows], pa.int32()),
                pa.array([int(ids[a] % pieces[leaf[a]]) for a, _ in rows], pa.int32()),
                pa.array([ids[a:b].tobytes() for a, b in rows]), pa.array([labels[a:b].tobytes() for a, b in rows]),
                pa.array([b"".join(vectors[a:b].to_pylist()) for a, b in rows])], ["leaf", "piece", "ids", "labels", "vectors"])

    return (placed.select("leaf", "vec_id", "label", "vector").repartitionByRange("leaf", F.xxhash64("vec_id"))
            .sortWithinPartitions("leaf", "vec_id")
            .mapInArrow(pack, "leaf int, piece int, ids binary, labels binary, vectors binary"))


def _sent(asked: DataFrame, tree: SplitTree, width: int, home: bool | None) -> DataFrame:
    """Send each anchor, with its windows ``lows`` to ``highs``, to the leaves within
    reach: only its own (``home``), all others (not ``home``) or all (None)."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tree)
        for whole in batches:
            for start in range(0, len(whole), ASKED_ROWS):
                batch = whole.slice(start, ASKED_ROWS)
                vectors = _matrix(batch["vector"], width)
                own = np.arange(len(pieces)) == batch["leaf"].to_numpy()[:, None]
                lows, highs = (np.array(batch[n].to_pylist(), np.float64) for n in ("lows", "highs"))
                if home:
                    reach = own
                else:
                    used = lows <= highs
                    reach = within_reach(tree, vectors, np.where(used, lows, np.inf).min(axis=1), np.where(used, highs, -np.inf).max(axis=1))
                    reach &= tree.leaf_rows > 0
                    if home is not None:
                        reach &= ~own
                ids, labels, packed = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors.astype(np.float32)
                sent = [(leaf, piece, ids[r].tobytes(), labels[r].tobytes(), packed[r].tobytes(), lows[r].tobytes(), highs[r].tobytes())
                        for leaf in np.flatnonzero(reach.any(axis=0)).tolist() for r in [reach[:, leaf]] for piece in range(pieces[leaf])]
                if sent:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*sent), [pa.int32()] * 2 + [pa.binary()] * 5)],
                        ["leaf", "piece", "asked_ids", "asked_labels", "asked_vectors", "lows", "highs"])

    return (asked.select("leaf", "vec_id", "label", "vector", "lows", "highs").repartitionByRange("leaf", "vec_id")
            .mapInArrow(send, "leaf int, piece int, asked_ids binary, asked_labels binary, asked_vectors binary, lows binary, highs binary"))


def _best(blocks: DataFrame, sent: DataFrame, width: int, same: bool, most: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): from every block the ``most`` best rows of each
    window, of the anchor's own label or of others."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
                asked, asked_labels = np.frombuffer(row["asked_ids"], np.int64), np.frombuffer(row["asked_labels"], np.int32)
                lows, highs = (np.frombuffer(row[n]).reshape(len(asked), -1) for n in ("lows", "highs"))
                scores = _matrix([row["asked_vectors"]], width) @ _matrix([row["vectors"]], width).T
                fits = (labels == asked_labels[:, None]) == same
                if same:
                    fits &= ids != asked[:, None]
                scores[~fits] = -np.inf
                each, found = np.arange(len(asked)), []
                for window in range(lows.shape[1]):
                    left = np.where((scores >= lows[:, window, None]) & (scores <= highs[:, window, None]), scores, -np.inf)
                    for _ in range(most):
                        at = left.argmax(axis=1)  # the first of equals has the lowest id
                        score = left[each, at]
                        hit = score > -np.inf
                        if not hit.any():
                            break
                        found.append((asked[hit], np.full(hit.sum(), window), ids[at[hit]], score[hit].astype(np.int64)))
                        left[each, at] = -np.inf
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     ["anchor_id", "window", "vec_id", "score"])

    # An anchor goes to many leaves, so there are far more rows to send than Spark expects
    # of the anchors. The hint keeps it from broadcasting them.
    return (blocks.join(sent.hint("merge"), ["leaf", "piece"]).drop("leaf", "piece")
            .mapInArrow(search, "anchor_id long, window long, vec_id long, score long"))


def _first(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor and window, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _windows(asked: DataFrame, bounds: DataFrame | None, lows: Callable[[], Column], highs: Callable[[], Column]) -> DataFrame:
    if bounds is not None:
        asked = asked.join(bounds.withColumnRenamed("anchor_id", "of"), F.col("vec_id") == F.col("of"), "left").drop("of")
    return asked.withColumn("lows", lows()).withColumn("highs", highs())


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (array of float); ``anchors``
    is true for the rows to mine for. Components count as floor(256 * x), and a score is
    the inner product with the anchor. An anchor's positives are the best other rows of
    its label. For each, the best rows of other labels that score between ``least`` and
    ``most`` percent of it are returned, ties by lower id.

    Rows with a null id, label or vector, or a component that is null or not finite, take
    no part. Of rows that repeat an id, the one with the lowest label and vector counts.
    Shorter vectors are continued with zeros. Scores are exact up to 2**53. Other columns
    are ignored; an empty table gives an empty frame.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
    width = max(1, usable.agg(F.max(F.size("embedding"))).first()[0] or 1)
    once = (usable.select("vec_id", F.struct("label", "embedding", F.coalesce(anchors, F.lit(False)).alias("asked")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            padded = np.zeros((len(sizes), width))
            padded[np.arange(width) < sizes[:, None]] = batch["embedding"].flatten().to_numpy()
            packed = np.floor(256 * padded).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([v.tobytes() for v in packed], pa.binary()), batch["asked"]],
                                             ["vec_id", "label", "vector", "asked"])

    packed = stored(once.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("int").alias("label"),
                                F.col("row.embedding").cast("array<float>").alias("embedding"), "row.asked")
                    .mapInArrow(whole, "vec_id long, label int, vector binary, asked boolean"), "negatives-vectors")
    sample = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED).select("vector").toArrow()["vector"]
    tree = build_tree(_matrix(sample.to_pylist(), width))
    placed = stored(_place(packed, tree, width), "negatives-placed")
    _measure(tree, placed, width)
    blocks = stored(_packed(placed, tree), "negatives-blocks")
    asked = placed.filter("asked")

    # The anchor's own leaf gives scores that the other leaves have to beat.
    anywhere = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    near = stored(_first(_best(blocks, _sent(_windows(asked, None, lambda: anywhere[0], lambda: anywhere[1]), tree, width, True),
                               width, True, positives), positives), "negatives-near")
    to_beat = near.filter(F.col("rank") == positives).select("anchor_id", "score")
    others = _sent(_windows(asked, to_beat, lambda: F.array(F.coalesce(F.col("score").cast("double"), F.lit(float("-inf")))),
                            lambda: anywhere[1]), tree, width, False)
    best = stored(_first(near.drop("rank").unionByName(_best(blocks, others, width, True, positives)), positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          (F.col("rank") - 1).cast("long").alias("window")), "negatives-positives")

    # One window for each positive; missing ones stay empty.
    by_rank = best.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "positive_score"))).alias("scores"))
    score = lambda i: F.try_element_at("scores", F.lit(i).cast("long"))
    lows = lambda: F.array(*[F.coalesce(F.ceil(score(i) * least / 100).cast("double"), F.lit(1.0)) for i in range(positives)])
    highs = lambda: F.array(*[F.coalesce(F.floor(score(i) * most / 100).cast("double"), F.lit(0.0)) for i in range(positives)])
    sent = _sent(_windows(asked.join(by_rank.select(F.col("anchor_id").alias("vec_id")), "vec_id", "left_semi"), by_rank, lows, highs),
                 tree, width, None)
    return (_first(_best(blocks, sent, width, False, negatives), negatives).join(best, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
