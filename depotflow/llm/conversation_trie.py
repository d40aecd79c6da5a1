"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that start with the same turns share a path from the root, so a
model that keeps what it has read needs each node's text only once. Every
node is named by two 64-bit hashes of the turns up to it.

Subtree totals come from contracting the tree in rounds of joins. Each round first
rakes: every leaf is taken off and adds its total to its parent. It then compresses: in
chains of nodes with a single child, nodes are taken out where a coin, tossed by hash, falls on them and
not on their child, and the child goes on under their parent with what they
carried. So the number of rounds grows with the logarithm of the longest conversation. At the end the
rounds are undone in reverse, and each node that was taken out gets its child's total and its own share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.session import run_folder, write_and_read


def _prefixes(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per turn: the node it leads to, that node's parent, and whether the conversation ends there."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    said = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.octet_length(text).cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(k), F.coalesce(F.col(role_col), F.lit("")), text).alias(k) for k in "ab"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    said = said.withColumn("depth", F.row_number().over(order).cast("long"))
    said = said.withColumns({k: F.xxhash64("depth", k) for k in "ab"})
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = {k: F.bit_xor(k).over(order.rowsBetween(Window.unboundedPreceding, 0)) for k in "ab"}
    said = said.select("conv_id", "depth", "bytes", "a", "b", F.struct(*(so_far[k].alias(k) for k in "ab")).alias("node"),
                       F.lead("depth").over(order).isNull().alias("last"))
    parent = F.struct(*(F.col(f"node.{k}").bitwiseXOR(F.col(k)).alias(k) for k in "ab"))
    return said.select("conv_id", "depth", "bytes", "node", parent.alias("parent"), "last")


def _subtree_totals(tree: DataFrame, sums: list[str], folder: str) -> DataFrame:
    """(node, *sums) with each of ``sums`` added up over the node and everything below it.

    ``tree`` holds node, parent (null for the root), children (their number) and the values of single nodes.
    """
    carried = [f"carried_{s}" for s in sums]
    tree = tree.withColumns({c: F.lit(0).cast("long") for c in carried})
    tree = write_and_read(tree, f"{folder}/tree-0")
    done, bypassed, step = [], [], 0
    while True:
        step += 1
        leaf = F.col("children") == 0
        done.append(tree.where(leaf).select("node", *sums))
        rest = tree.where(~leaf)
        if rest.isEmpty():
            break
        # Rake: leaves add their totals to their parents, which also learn how many children they keep.
        gained = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.when(leaf, F.col(s) + F.col(c)).otherwise(0)).alias(f"new_{s}") for s, c in zip(sums, carried)),
            F.count(F.when(~leaf, 1)).alias("left"), F.max(F.when(~leaf, F.col("node"))).alias("child"))
        raked = rest.join(gained, "node").select(
            "node", "parent", F.col("left").alias("children"), "child", *((F.col(s) + F.col(f"new_{s}")).alias(s) for s in sums), *carried)
        raked = write_and_read(raked, f"{folder}/raked-{step}")

        # Compress: a node with one child goes where the coin falls on it and not on its child.
        def coin(node: str):
            return F.xxhash64(F.lit(step), node).bitwiseAND(F.lit(1)) == 1

        goes = F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull() & coin("node") & ~coin("child"), F.lit(False))
        gone = raked.where(goes).select(F.col("node").alias("parent"), F.col("parent").alias("above"),
                                        *(F.col(s).alias(f"own_{s}") for s in sums), *(F.col(c).alias(f"old_{c}") for c in carried))
        after = raked.where(~goes).join(gone, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "children", *sums,
            *((F.col(c) + F.coalesce(F.col(f"own_{s}") + F.col(f"old_{c}"), F.lit(0))).alias(c) for s, c in zip(sums, carried)),
            F.when(F.col("above").isNotNull(), F.col("parent")).alias("via"),
            *((F.col(f"own_{s}") + F.col(c)).alias(f"via_{s}") for s, c in zip(sums, carried)))
        after = write_and_read(after, f"{folder}/tree-{step}")
        bypassed.append(after.where("via is not null").select("node", "via", *(f"via_{s}" for s in sums)))
        tree = after.select("node", "parent", "children", *sums, *carried)

    totals = done[0]
    for part in done[1:]:
        totals = totals.union(part)
    for k, part in reversed(list(enumerate(bypassed))):
        again = part.join(totals, "node").select(F.col("via").alias("node"), *((F.col(s) + F.col(f"via_{s}")).alias(s) for s in sums))
        totals = totals.union(write_and_read(again, f"{folder}/expanded-{k}"))
    return totals


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations as ``nodes``, and the node where each conversation ``ends``.

    ``nodes``: node, conv_id (the smallest that begins so), depth (turns so far), parent_conv_id (the parent's
    conv_id; null for the root), n_convs, n_children, and over the whole subtree n_leaves and saved_bytes: the text that need not
    be read again, which is each node's last text once for every conversation but the first. ``ends``: conv_id, node.

    A conversation's turns are taken in their order, null first; turns of equal rank keep a fixed order, and repeated
    rows are turns of their own. Null roles and texts count as empty. ``conversations`` (a table with the ids) adds those
    without any turn, which end at the root. Rows without an id are left out. Without any conversation there is no node.
    """
    folder = run_folder(turns.sparkSession, "conversation-trie")
    root = F.struct(*(F.lit(0).cast("long").alias(k) for k in "ab"))
    steps = write_and_read(_prefixes(turns, id_col, turn_col, role_col, text_col), f"{folder}/steps")
    ends = steps.where("last").select("conv_id", "node")
    if conversations is not None:
        every = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id")).distinct()
        ends = ends.union(every.join(ends, "conv_id", "left_anti").select("conv_id", root.alias("node")))
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                                      F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.unionByName(top.select(root.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"),
                                         F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), "n_convs", F.lit(0).cast("long").alias("bytes")))
    nodes = write_and_read(nodes, f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = write_and_read(nodes.join(children, "node", "left").fillna(0, ["n_children"]), f"{folder}/counted")

    single = nodes.select("node", "parent", F.col("n_children").alias("children"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    totals = _subtree_totals(single, ["n_leaves", "saved_bytes"], folder)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(totals, "node").join(parents, "parent", "left")
    return named.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends
