"""A Merkle tree over the rows of a table, built by joins between siblings.

Every row is a leaf.  The leaves of each group form a tree of their own, whose
last node is the group's root, and the groups' roots form the tree above them.
``fanout`` consecutive nodes make up a run and become one node of the next
level.  A level joins every node with the nodes at the places of its siblings;
then the first node of each run, which now knows all of them, becomes the parent.

Digests are SHA-256 in lower-case hexadecimal; a node's input is the text of its
children's digests.  Each level is a table a ``fanout``-th as long as the one
before, so all of them together cost little more than the leaves.  A row's proof
is put together from the root downwards: the digests of its siblings, then the
proof of its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import written


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value's UTF-8 length, ``:`` and text, or ``-`` for null."""
    texts = [x.cast("string") for x in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves (tree, id, digest, ...)`` with their ``place`` in the tree and its ``size``.

    The leaves of a tree ascend by ``id`` (null first), and equal ids by digest.  Ranges of
    leaves are counted and then numbered side by side, so a tree may be larger than any task.
    """
    order = ["tree", "id", "digest"]
    ranges = written(leaves.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "leaves")
    counts = ranges.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    counts = counts.select(
        F.col("tree").alias("_tree"),
        F.col("_part").alias("_range"),
        F.sum("_n").over(tree).alias("size"),
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")).alias("_before"),
    )
    own = F.row_number().over(Window.partitionBy("tree", "_part").orderBy("id", "digest"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_range"))
    placed = ranges.withColumn("_own", own).join(counts, same)
    return placed.withColumn("place", F.col("_before") + F.col("_own") - 1).drop("_tree", "_part", "_range", "_before", "_own")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with ``siblings``: the digests of the others in the run, from left to right (null where it ends)."""
    slot = F.col("place") % fanout
    found = nodes
    for k in range(fanout - 1):
        if fanout == 2:
            place = F.col("place").bitwiseXOR(F.lit(1))
        else:
            place = F.col("place") - slot + k + F.when(slot <= k, 1).otherwise(0)
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{k}"))
        found = found.withColumn("_at", place).join(
            other, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_at") == F.col("_place")), "left"
        )
        found = found.drop("_tree", "_place", "_at")
    return found.select(*nodes.columns, F.array(*(F.col(f"_{k}") for k in range(fanout - 1))).alias("siblings"))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of each level, ``tree, place, size, digest, siblings``; size 1 marks a root.

    A root stands in the level where its tree ends, without siblings.
    """
    nodes, levels = leaves.select("tree", "place", "size", "digest"), []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        level = written(_with_siblings(nodes, fanout), "level")
        levels.append(level)
        if largest <= 1:
            return levels
        largest = -(-largest // fanout)
        firsts = level.where((F.col("size") > 1) & (F.col("place") % fanout == 0))
        nodes = firsts.select(
            "tree",
            F.floor(F.col("place") / fanout).alias("place"),
            F.ceil(F.col("size") / fanout).alias("size"),
            _digest(F.concat("digest", F.array_join("siblings", ""))).alias("digest"),
        )


def _proofs(levels: list[DataFrame], above: DataFrame | None, fanout: int) -> DataFrame:
    """``tree, place, slots, proof`` of each leaf, from the roots' own proofs ``above (_tree, slots, proof)``.

    ``proof`` holds the siblings of each level and ``slots`` the node's place in its run.
    """
    nothing = F.array().cast("array<int>").alias("slots"), F.array().cast("array<array<string>>").alias("proof")
    upper = None
    for level in reversed(levels):
        roots = level.where("size = 1").select("tree", "place")
        if above is None:
            found = roots.select("*", *nothing)
        else:
            found = roots.join(above, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "place", "slots", "proof")
        if upper is not None:
            parents = upper.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "slots", "proof")
            nodes = level.where("size > 1").withColumn("_parent", F.floor(F.col("place") / fanout))
            nodes = nodes.join(parents, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_parent") == F.col("_place")))
            found = found.unionByName(
                nodes.select(
                    "tree",
                    "place",
                    F.concat(F.array((F.col("place") % fanout).cast("int")), "slots").alias("slots"),
                    F.concat(F.array("siblings"), "proof").alias("proof"),
                )
            )
        upper = written(found, "proofs")
    return upper


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, level by level and left to right."""
    return _digest(F.array_join(F.flatten(proof), ""))


def fold_proof(leaf: Column, slots: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    steps = F.zip_with(slots, proof, lambda slot, siblings: F.struct(slot.alias("slot"), siblings.alias("siblings")))

    def parent(digest: Column, step: Column) -> Column:
        left = F.array_join(F.slice(step["siblings"], F.lit(1), step["slot"]), "")
        right = F.array_join(F.slice(step["siblings"], step["slot"] + 1, F.greatest(F.size(step["siblings"]), F.lit(1))), "")
        return _digest(F.concat(left, digest, right))

    return F.aggregate(steps, leaf, parent)


def build_manifest(
    rows: DataFrame, tree: str, id_column: str, digest: Column, fanout: int = 2, keep: Column | None = None
) -> DataFrame:
    """A row for each of ``rows`` with its leaf and the way from it to the root.

    ``tree`` names the column whose values, null included, have a tree each;
    ``digest`` is a leaf's digest.  The trees' roots are ordered by that value
    (null first, text by its UTF-8 bytes).  Columns: ``tree, id, leaf, subroot,
    root, slots, proof`` and ``kept``, a further value of the row.  Rows that
    repeat an id are leaves of their own; an empty table gives no rows.  Check a
    row with ``fold_proof``.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    kept = F.lit(None) if keep is None else keep
    leaves = rows.select(
        F.col(tree).alias("tree"), F.col(id_column).alias("id"), digest.alias("digest"), kept.cast("string").alias("kept")
    )
    leaves = written(numbered(leaves), "numbered")
    levels = _levels(leaves, fanout)

    subroots = [level.where("size = 1").select(F.lit(0).alias("tree"), F.col("tree").alias("id"), "digest") for level in levels]
    tops = written(numbered(reduce(DataFrame.unionByName, subroots)), "subroots")
    upper = _levels(tops, fanout)
    root = upper[-1].where("size = 1").select("digest").scalar()
    above = _proofs(upper, None, fanout).join(tops.select("place", "id", F.col("digest").alias("subroot")), "place")
    above = written(above.select(F.col("id").alias("_tree"), "subroot", "slots", "proof"), "upper-proofs")

    same_tree = F.col("tree").eqNullSafe(F.col("_tree"))
    proofs = _proofs(levels, above.drop("subroot"), fanout)
    proofs = proofs.withColumnsRenamed({"tree": "_tree", "place": "_place"})
    found = leaves.join(proofs, same_tree & (F.col("place") == F.col("_place"))).drop("_tree", "_place")
    found = found.join(above.select("_tree", "subroot"), same_tree)
    return found.select("tree", "id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "slots", "proof", "kept")
