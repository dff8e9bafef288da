"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each of them.

The rows of each group are the leaves of a tree in which every eight
consecutive nodes become their hash; the groups' subroots are the leaves of one
more such tree. Only every third level is stored. A proof needs the siblings on
all levels, so the missing levels of an aligned subtree are computed again from
its stored nodes, the siblings read off, and the levels dropped. As siblings far
from the leaves are the same for a whole subtree, they arrive there once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.workspace import read_table

FAN = 8
#: Levels between two stored ones.
LEVELS = 3
SUBTREE = FAN ** LEVELS
NODES = "tree long, position long, node string, size long"
#: For each node: its subroot, and on every level above it the siblings before and after, concatenated.
PATHS = "tree long, position long, node string, subroot string, before array<string>, after array<string>"
PROOFS = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(value: Column) -> Column:
    """A value with its length, so that neighbouring ones cannot be confused; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    return F.sha2(F.concat(*map(encoded, values)), 256)


def grown(nodes: list[str], alone: bool) -> list[list[str]]:
    """The levels of one stored subtree, from its stored nodes up. A tree that is ``alone`` in it ends at one node."""
    levels = [nodes]
    while len(levels) <= LEVELS and not (alone and len(levels[-1]) == 1):
        last = levels[-1]
        levels.append([digest("".join(last[i:i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node's ancestors in their runs, level by level."""
    before, after = [], []
    for level in levels[:-1]:
        run = place - place % FAN
        before.append("".join(level[run:place]))
        after.append("".join(level[place + 1:run + FAN]))
        place //= FAN
    return before, after


def folded(node: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(before, after):
        node = digest(left + node + right)
    return node


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every third level of all trees, from the leaves up to one node per tree."""
    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        first = nodes.iloc[0]
        return pd.DataFrame({"tree": [first.tree], "position": [first.position // SUBTREE],
                             "node": grown(nodes.node.tolist(), first["size"] <= SUBTREE)[-1],
                             "size": [-(-first["size"] // SUBTREE)]})

    levels = [leaves]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        subtrees = levels[-1].select("tree", "position", "node", "size").groupBy(
            "tree", F.floor(F.col("position") / SUBTREE))
        levels.append(written(subtrees.applyInPandas(top, NODES), "nodes"))
    return levels


def with_paths(nodes: DataFrame, above: DataFrame, describe: Callable, schema: str) -> DataFrame:
    """``describe`` applied to each subtree of stored nodes: its rows in order, its levels, and the row of its top."""
    def run(rows: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        return describe(rows, grown(rows.node.tolist(), rows["size"].iloc[0] <= SUBTREE), tops.iloc[0])

    return (nodes.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("position"))
            .cogroup(above.groupBy("tree", "position")).applyInPandas(run, schema))


def paths_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of the nodes on the lowest of some stored levels, given those of the highest."""
    def describe(rows: pd.DataFrame, inner: list[list[str]], top: pd.Series) -> pd.DataFrame:
        own = [siblings(inner, i) for i in range(len(rows))]
        return pd.DataFrame({
            "tree": rows.tree, "position": rows.position, "node": rows.node, "subroot": top.subroot,
            "before": [[*b, *top.before] for b, _ in own], "after": [[*a, *top.after] for _, a in own]})

    for nodes in reversed(levels[:-1]):
        above = written(with_paths(nodes, above, describe, PATHS), "paths")
    return above


def numbered_leaves(rows: DataFrame, group: str) -> DataFrame:
    """Rows with ``tree`` (their group's rank, null first), ``position`` in it from 0, and its ``size``.

    The order within a group is by key, then leaf. A group spreads over as many tasks as its size asks for.
    """
    order = [F.col(group).asc_nulls_first(), F.col("key").asc_nulls_first(), "node"]
    ranged = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("turn")), "ranged")
    # one row for each partition and group
    chunks = ranged.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("turn").alias("first"))
    own = Window.partitionBy(group)
    chunks = chunks.select(
        F.col(group).alias("of"), F.col("part").alias("in"), "first",
        (F.sum("n").over(own.orderBy("part")) - F.col("n")).alias("start"), F.sum("n").over(own).alias("size"),
        F.dense_rank().over(Window.orderBy(F.col(group).asc_nulls_first())).cast("long").alias("tree"))
    placed = ranged.join(chunks, (F.col("part") == F.col("in")) & F.col(group).eqNullSafe(F.col("of")))
    return placed.select("tree", (F.col("start") + F.col("turn") - F.col("first")).alias("position"), "node", "size",
                         "key", "claimed")


def prove(rows: DataFrame, key: Column, group: Column, leaf: Column, claimed: Column) -> DataFrame:
    """Each row's ``key``, leaf, subroot, root, the hash of its proof, and the root that a claimed leaf leads to.

    ``leaf`` is the hash that goes into the tree, ``claimed`` one that is
    tested against it with the row's proof (null: the leaf itself). A group's
    leaves ascend by key; null is a group, and a key, like any other. Rows with
    the same key follow each other by their leaves.
    """
    leaves = written(rows.select(key.cast("long").alias("key"), group.alias("group"), leaf.alias("node"),
                                 claimed.alias("claimed")), "leaves")
    leaves = written(numbered_leaves(leaves, "group"), "numbered")
    trees = stored_levels(leaves)
    count = F.count("*").over(Window.partitionBy())  # one row for each group
    subroots = written(trees[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"),
                                        "node", count.alias("size")), "subroots")
    crown = stored_levels(subroots)
    nothing = F.array().cast("array<string>")
    top = crown[-1].select("tree", "position", "node", F.lit("").alias("subroot"), nothing.alias("before"),
                           nothing.alias("after"))
    root = (crown[-1].first() or {"node": ""})["node"]
    tops = paths_down(crown, top).select(
        (F.col("position") + 1).alias("tree"), F.lit(0).cast("long").alias("position"), "node",
        F.col("node").alias("subroot"), "before", "after")

    def describe(rows: pd.DataFrame, inner: list[list[str]], top: pd.Series) -> pd.DataFrame:
        proofs, roots = [], []
        for place, (node, claim) in enumerate(zip(rows.node, rows.claimed)):
            before, after = siblings(inner, place)
            before, after = [*before, *top.before], [*after, *top.after]
            proofs.append(digest("".join(b + a for b, a in zip(before, after))))
            roots.append(folded(claim or node, before, after))
        return pd.DataFrame({"key": rows.key.astype("Int64"), "leaf": rows.node, "subroot": top.subroot, "root": root,
                             "proof_sha256": proofs, "folded_root": roots})

    return with_paths(leaves, paths_down(trees[1:], tops), describe, PROOFS)


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, by language, tried out on a third of them with lower-cased text.

    ``verified`` tells whether the (possibly altered) document still leads to the root.
    """
    docs = read_table(spark, tables, "documents")
    own = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    claimed = F.when(altered, leaf_hash(*own, F.translate("text", LETTERS, LETTERS.lower())))
    proved = prove(docs, F.col("doc_id"), F.col("lang"), leaf_hash(*own, F.col("text")), claimed)
    return proved.withColumnRenamed("key", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
