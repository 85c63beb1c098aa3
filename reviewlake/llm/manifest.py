"""A Merkle manifest of a dataset: one digest for the whole, and for every row the few
digests that prove it belongs to it.

Rows are the leaves of their group's tree, numbered by rank. A node is labelled with
the interval of leaf ranks that it covers: ``RUN`` neighbouring nodes have one parent,
whose interval is the union of theirs. The groups' own digests are the leaves of one
last tree.

Levels are handled in buckets of ``BUCKET_LEVELS``. A block holds all nodes of a bucket
below one node, so it has a fixed size whatever the tree's. From the bottom up, each
block yields the digest of its top node; from the top down, it is joined with the node
of the next bucket whose interval contains it, which brings the proof of all ancestors.
Within a block, a node's siblings are its parent's interval less its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored
from reviewlake.operators.positions import with_global_position

RUN = 3
BUCKET_LEVELS = 6  # up to 729 nodes enter a block


def digest_of(*fields: Column | str) -> Column:
    """SHA-256 (lower-case hexadecimal) of a row's fields: each as its length in bytes,
    a colon and its text, or ``-`` if it is null, so no two rows run together alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _width(bucket: int) -> int:
    """How many leaves a node at the foot of a bucket covers."""
    return RUN ** (BUCKET_LEVELS * bucket)


def _parents(level: Column) -> Column:
    """The digests one level up: of each run of neighbours, the last one shorter."""
    runs = F.sequence(F.lit(0), ((F.size(level) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, RUN), ""), 256))


def _blocks(nodes: DataFrame, bucket: int) -> DataFrame:
    """Gather nodes (tree, n, low, digest, row) at the foot of a bucket into blocks:
    ``nodes`` by rank and the digests of all ``levels`` up to the block's top node.
    ``n`` is the number of leaves of the tree, ``low`` the first rank covered."""
    above = F.lit(_width(bucket + 1)).cast("decimal(38,0)")
    height = reduce(lambda a, b: a + b, [(F.col("n") > RUN ** k).cast("int") for k in range(
        BUCKET_LEVELS * bucket, BUCKET_LEVELS * (bucket + 1))])
    gathered = nodes.groupBy("tree", "n", (F.col("low") - F.col("low") % above).cast("long").alias("first")).agg(
        F.array_sort(F.collect_list(F.struct("low", "digest", "row"))).alias("nodes"))
    levels = F.aggregate(
        F.slice(F.array(*[F.lit(k) for k in range(BUCKET_LEVELS)]), 1, height),
        F.array(F.transform("nodes", lambda node: node["digest"])),
        lambda so_far, _: F.concat(so_far, F.array(_parents(F.element_at(so_far, -1)))))
    return gathered.select("tree", "n", F.col("first").alias("low"), "nodes", levels.alias("levels"))


def _siblings(place: Column) -> Column:
    """For the node at a place of a block, the siblings of it and its ancestors within
    the block, nearest first: digests ``before`` and ``after`` it in its run."""
    def at_level(level: Column, height: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(float(RUN)), height)).cast("int")
        start = own - own % RUN
        return F.struct(F.array_join(F.slice(level, start + 1, own - start), "").alias("before"),
                        F.array_join(F.slice(level, own + 2, start + RUN - 1 - own), "").alias("after"))
    return F.transform(F.slice("levels", 1, F.size("levels") - 1), at_level)


def _climb(leaves: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """(the blocks of each bucket, the top digest of each tree)."""
    buckets, nodes = [], leaves
    while True:
        blocks = stored(_blocks(nodes, len(buckets)), "manifest-blocks")
        buckets.append(blocks)
        if _width(len(buckets)) >= largest:
            break
        nodes = blocks.filter(F.col("n") > _width(len(buckets))).select(
            "tree", "n", "low", F.col("levels")[F.size("levels") - 1][0].alias("digest"), F.lit(0).alias("row"))
    tops = [blocks.filter(F.col("n") <= _width(i + 1)).select(
        "tree", F.col("levels")[F.size("levels") - 1][0].alias("digest")) for i, blocks in enumerate(buckets)]
    return buckets, reduce(DataFrame.unionByName, tops)


def _descend(buckets: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(row, proof, top) of every leaf. ``tops`` has one row per tree: ``above``, the
    proof of its top node, and ``top``, values for all its leaves."""
    nodes = None
    for i in reversed(range(len(buckets))):
        whole = F.col("n") <= _width(i + 1)
        placed = buckets[i].filter(whole).join(tops, "tree")
        if nodes is not None:
            placed = placed.unionByName(buckets[i].filter(~whole).join(nodes, ["tree", "low"]).select(placed.columns))
        each = F.transform("nodes", lambda node, place: F.struct(
            node["low"].alias("low"), node["row"].alias("row"), F.concat(_siblings(place), "above").alias("above")))
        nodes = (placed.select("tree", "top", F.explode(each).alias("node"))
                 .select("tree", "node.low", "node.row", "node.above", "top"))
    return nodes.select("row", F.col("above").alias("proof"), "top")


def with_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``leaves`` with ``subroot``, the digest of the row's group, ``root``, that of the
    whole table, and ``proof``: for each level from the row up, the digests ``before``
    and ``after`` its ancestor in the run, which :func:`folded` needs.

    ``leaves`` has a ``leaf`` digest (see :func:`digest_of`), the columns named by
    ``group`` and ``order``, and any others, which are returned as they are; keep them
    narrow, since up to 729 rows travel together. Groups are ordered by value and rows
    by ``order``, nulls first; rows with equal ``order`` by their leaf, so repeated rows
    each have a place of their own. An empty table gives an empty frame.
    """
    spark = leaves.sparkSession
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    named = stored(leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(group).alias("group"),
                                 F.col(order).alias("order"), F.col("leaf").alias("digest")), "manifest-leaves")
    ranked = with_global_position(named, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")])
    # A group is named by the position of its first row: never null, and in order.
    groups = stored(ranked.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n"))
                    .withColumnRenamed("group", "of"), "manifest-groups")
    sizes = groups.agg(F.coalesce(F.max("n"), F.lit(0)), F.count(F.lit(1))).first()
    buckets, subroots = _climb(
        ranked.join(groups, F.col("group").eqNullSafe(F.col("of")))
        .select("tree", "n", (F.col("position") - F.col("tree")).alias("low"), "digest", "row"), sizes[0])

    in_order = with_global_position(subroots, [F.col("tree")])
    group_buckets, root = _climb(in_order.select(
        F.lit(0).cast("long").alias("tree"), F.lit(sizes[1]).cast("long").alias("n"), (F.col("position") - 1).alias("low"),
        "digest", F.struct("tree", "digest").alias("row")), sizes[1])
    no_siblings = F.from_json(F.lit("[]"), "array<struct<before:string,after:string>>")
    tops = (_descend(group_buckets, root.select("tree", no_siblings.alias("above"), F.struct(F.col("digest").alias("root")).alias("top")))
            .select("row.tree", F.col("proof").alias("above"),
                    F.struct(F.col("row.digest").alias("subroot"), "top.root").alias("top")))
    return (_descend(buckets, stored(tops, "manifest-tops"))
            .select("row.*", "top.subroot", "top.root", "proof"))


def proof_text(proof: Column | str = "proof") -> Column:
    """All digests of a proof in a row, from the leaf up and left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf leads to by its proof: the table's own root if, and only if,
    the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))
