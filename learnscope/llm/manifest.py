"""Merkle manifest of a table: a hash for every row, and proof that the row belongs to the table.

Rows are the leaves of one tree per group, in the order of their ids. Every `FANOUT`
consecutive nodes are hashed into one, until one is left; the groups' roots make a last
tree in the same way. A row's proof lists, level by level, the hashes beside its own, so
anyone who has the root and the proof can check the row without the rest of the table.

Leaves are dealt into aligned blocks, each of which hashes its own subtree. Then the blocks
exchange their nodes like a butterfly network: in every round each block meets the blocks
that hold the neighbouring subtrees, and all of them hash the common parent. So each block
collects the upper part of its proofs on the way up, and nothing is passed down afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscope.sources.shared import broadcast_if_small, store

FANOUT = 8
LEVELS = 3  # that a block hashes by itself: blocks of 8 * 8 * 8 leaves
BLOCK = FANOUT ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the values, each led by its length in bytes; NULL and empty values differ."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's hash and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(proof: Column | str) -> Column:
    """One hash of all hashes in a proof, from the leaf's level to the top and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _beside(nodes: Column, place: Column) -> Column:
    """The hashes before and after `place` (from 0) within its run of FANOUT nodes."""
    own = place % FANOUT
    return F.struct(F.array_join(F.slice(nodes, place - own + 1, own), "").alias("before"),
                    F.array_join(F.slice(nodes, place + 2, FANOUT - 1 - own), "").alias("after"))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with `place`, from 0 in the given order within their tree, and `leaves`, the size of the tree.

    Only counts per tree and sorted partition are added up, so no task sees a whole tree.
    """
    line = F.monotonically_increasing_id()
    ranked = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranked = store(ranked.withColumn("part", F.spark_partition_id()).withColumn("line", line), "manifest-leaves")
    runs = ranked.groupBy("tree", "part").agg(F.count("line").alias("n"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = store(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves")), "manifest-runs")
    return (ranked.join(broadcast_if_small(starts), ["tree", "part"])
            .withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift"))


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Blocks of `rows` in order with the nodes of their own subtree, from the leaves in level0 up."""
    blocks = blocks.withColumn("level0", F.transform("rows", lambda r: r["leaf"]))
    for i in range(LEVELS):
        below = F.col(f"level{i}")
        parents = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int")),
                              lambda run: F.sha2(F.array_join(F.slice(below, run * FANOUT + 1, FANOUT), ""), 256))
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("leaves") > FANOUT ** i, parents).otherwise(below))
    return blocks


def _inner_proof(place: Column) -> Column:
    """Proof of the leaf at `place` of a block, up to the block's own node."""
    levels = [F.when(F.col("leaves") > FANOUT ** i, _beside(F.col(f"level{i}"), F.floor(place / FANOUT ** i).cast("int"))) for i in range(LEVELS)]
    return F.filter(F.array(*levels), lambda level: level.isNotNull())


def _exchanged(nodes: DataFrame) -> DataFrame:
    """Per block the tree's root as `node` and the proof from the block's own node up to it.

    In the round for subtrees of `width` blocks, a block meets those at the same position in
    up to FANOUT neighbouring subtrees. The last subtree may be smaller; its blocks then also
    stand in for the positions that it lacks.
    """
    most, width = nodes.agg(F.max("blocks")).first()[0] or 0, 1
    nodes = nodes.withColumn("proof", F.array().cast(PROOF))
    while width < most:
        open_, position = F.col("blocks") > width, F.col("block") % width
        present = F.least(F.lit(width), F.col("blocks") - F.col("block") + position)  # blocks in this one's subtree
        places = F.when(open_, F.sequence(position, F.lit(width - 1).cast("bigint"), present)).otherwise(F.array(position))
        group = Window.partitionBy("tree", F.floor(F.col("block") / (width * FANOUT)), "at")
        digit = F.floor(F.col("block") / width)
        met = nodes.withColumn("at", F.explode(places)).withColumn(
            "met", F.when(open_, F.array_sort(F.collect_list(F.struct(digit.alias("digit"), "node")).over(group))))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("met", keep), lambda m: m["node"]), "")

        level = F.struct(joined(lambda m: m["digit"] < digit).alias("before"), joined(lambda m: m["digit"] > digit).alias("after"))
        nodes = store(met.where(F.col("at") == position).select(
            "tree", "block", "blocks", F.when(open_, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(open_, F.array_append("proof", level)).otherwise(F.col("proof")).alias("proof")), "manifest-round")
        width *= FANOUT
    return nodes


def _proven(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """`leaves` (tree, leaf and other columns) with the proof up to their tree's root, and (tree, top), the roots."""
    kept = [c for c in leaves.columns if c not in ("tree", "leaf")]
    in_order = F.array_sort(F.collect_list(F.struct("place", "leaf", *kept)))
    blocks = store(_placed(leaves, order).groupBy("tree", "leaves", F.floor(F.col("place") / BLOCK).alias("block")).agg(in_order.alias("rows")), "manifest-blocks")
    nodes = _with_levels(blocks).select("tree", "block", F.ceil(F.col("leaves") / BLOCK).alias("blocks"), F.element_at(f"level{LEVELS}", 1).alias("node"))
    above = _exchanged(store(nodes, "manifest-nodes"))
    upper = broadcast_if_small(above.select("tree", "block", F.col("proof").alias("upper")), 10_000)
    rows = F.transform("rows", lambda r: F.struct(r.alias("row"), F.concat(_inner_proof((r["place"] % BLOCK).cast("int")), "upper").alias("proof")))
    found = _with_levels(blocks.join(upper, ["tree", "block"])).select("tree", F.explode(rows).alias("r"))
    return found.select("tree", "r.row.leaf", *[F.col(f"r.row.{c}").alias(c) for c in kept], "r.proof"), above.where("block = 0").select("tree", F.col("node").alias("top"))


def manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", others: dict[str, Column] | None = None) -> DataFrame:
    """Per row its id, group, leaf, subroot (its group's root), root (the table's) and proof.

    `leaf` is the hash of a row, see row_hash(); `others` are further values to hand through.
    Within a group rows go by ascending id, NULL first, and those that share an id by their
    leaf. Groups go by the bytes of their name, NULL first. An empty table gives no rows.
    """
    others = others or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # sorts as the groups do, and is never NULL
    handed = F.struct(F.lit(0).alias("none"), *[c.alias(f"other{i}") for i, c in enumerate(others.values())])
    found, subroots = _proven(rows.select(group.alias("tree"), leaf.alias("leaf"), F.col(id_col).alias("id"), handed.alias("others")), ["id", "leaf"])
    tops, root = _proven(subroots.select(F.lit("").alias("tree"), F.col("top").alias("leaf"), F.col("tree").alias("group")), ["group"])
    tops = tops.join(F.broadcast(root), "tree").select(F.col("group").alias("tree"), F.col("leaf").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    return found.join(broadcast_if_small(store(tops, "manifest-roots"), 10_000), "tree").select(
        F.col("id").alias(id_col), F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias(group_col), "leaf", "subroot", "root",
        F.concat("proof", "upper").alias("proof"), *[F.col(f"others.other{i}").alias(name) for i, name in enumerate(others)])
