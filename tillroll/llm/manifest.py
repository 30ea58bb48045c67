"""Merkle tree over a table: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree for each group, and the groups' digests are the
leaves of a tree above them. Whoever holds a row and its proof can tell, from the
root alone, whether the row is unchanged.

Every eight neighbours share a parent. Leaves are numbered within their group, so
a node's siblings stand at fixed distances in the same table: ``lag`` and ``lead``
columns fetch them, and the slot in its run of eight and the length of the run
say which of them count. The first child of a run hashes the parent and carries it
on, eight times as far from its next siblings. Four levels fit into one window
over 4,096 rows, so no window grows with the table and one shuffle serves four levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.store import read_table, stored
from tillroll.operators.ranking import ranged_rows

RUN = 8  # children of a node
LEVELS = 4  # that one window builds
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in front, so that no two rows read the same; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``leaves`` with their place ``at`` (from 0) within their ``tree`` and the tree's ``size``.

    ``order`` must be unique within a tree. Large trees are numbered range by range.
    """
    rows, ranges = ranged_rows(leaves, order, group="tree")
    sizes = ranges.select(
        "_range", "tree", "_before", "_first", F.sum("_n").over(Window.partitionBy("tree")).alias("size")
    )
    return rows.join(sizes, ["_range", "tree"]).select(
        *leaves.columns, (F.col("_before") + F.col("_range_pos") - F.col("_first")).alias("at"), "size"
    )


def _with_levels(nodes: DataFrame) -> DataFrame:
    """Add ``top``, the digest four levels up (on the first row of each block), and ``path``.

    ``path`` lists what stands left and right of a row's ancestors, from the row itself upwards.
    """
    window = Window.partitionBy("tree", "block").orderBy("at")
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("block", F.expr(f"at div {BLOCK}")).withColumn("top", F.col("digest"))
    path = []
    for level in range(LEVELS):
        step = RUN**level
        place = F.expr(f"at div {step}")
        count = F.expr(f"(size + {step - 1}) div {step}")  # nodes of the tree on this level
        slot = place % RUN
        length = F.least(F.lit(RUN), count - place + slot)
        left = [F.when(slot >= k, F.lag("top", k * step).over(window)) for k in range(RUN - 1, 0, -1)]
        right = [F.when(slot + k < length, F.lead("top", k * step).over(window)) for k in range(1, RUN)]
        first, alone = F.col("at") % step == 0, count == 1
        sides = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        # The sides of a node hold for every row below it, up to the next node.
        nodes = nodes.withColumn(f"sides{level}", F.last(F.when(first, sides), ignorenulls=True).over(so_far))
        path.append(F.when(~alone, F.col(f"sides{level}")))
        parent = F.when(slot == 0, digest(F.col("top"), F.col(f"sides{level}.right")))
        nodes = nodes.withColumn("top", F.when(first, F.when(alone, F.col("top")).otherwise(parent)))
    return nodes.withColumn("path", F.array_compact(F.array(*path))).drop(*[f"sides{i}" for i in range(LEVELS)])


def _parents(nodes: DataFrame) -> DataFrame:
    return (
        _with_levels(nodes)
        .filter(F.col("at") % BLOCK == 0)
        .select("tree", F.col("block").alias("at"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("top").alias("digest"))
    )


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then every fourth level above them, up to one node for each tree."""
    rounds = [leaves]
    while True:
        rounds.append(stored(_parents(rounds[-1]), "manifest-nodes"))
        if (rounds[-1].agg(F.max("size")).first()[0] or 0) <= 1:
            return rounds


def _with_paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their whole ``path`` to the root.

    ``tops`` continues the path of each tree: ``tree``, ``path``, and columns to hand down.
    """
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    above = rounds[-1].select("tree", "at").join(tops, "tree")
    for nodes in rounds[-2::-1]:
        upper = above.select("tree", F.col("at").alias("block"), F.col("path").alias("rest"), *handed)
        # Both sides are dealt by tree and block, so the rows of the window stay where they are.
        above = _with_levels(nodes).join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("block", "rest", "top")
    return above


def build_manifest(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Digests and proofs of ``leaves``: columns ``tree`` (text), ``digest``, and any others.

    ``order`` sorts the leaves of a tree and must be unique there. Trees are sorted
    by name, bytewise. Adds ``subroot`` (the tree's digest), ``root`` (that of all
    trees) and ``path``: for each level with siblings, their digests ``left`` and
    ``right`` of the node, joined. Columns named like these, ``at``, ``size``,
    ``block`` or ``top`` are not allowed. No leaves, no rows.
    """
    rounds = _rounds(numbered(leaves, order))
    subroots = numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), [F.col("name").asc()])
    upper = _rounds(subroots)
    roots = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = _with_paths(upper, roots).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _with_paths(rounds, tops).drop("at", "size")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, sides: digest(sides["left"], node, sides["right"]))


def manifest_leaves(docs: DataFrame, tampered: Column) -> DataFrame:
    """One leaf for each document, in the tree of its language.

    ``changed`` is the leaf that a tampered text would have, where ``tampered`` is
    true. Null languages form a tree of their own, which comes first.
    """
    def leaf(text: Column) -> Column:
        return digest(*[field(text if name == "text" else F.col(name)) for name in FIELDS])

    lower = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        leaf(F.col("text")).alias("digest"),
        F.when(tampered, leaf(lower)).alias("changed"),
        F.monotonically_increasing_id().alias("row"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the documents, checked with every third text put in lower case.

    One row for each row of the table. Any column may be null; equal rows are
    leaves of their own, side by side; other columns than the five hashed ones
    play no part. Texts count whole. Tampering that changes nothing is not found.
    """
    docs = read_table(spark, tables_dir, "documents").select(*FIELDS)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    # Only digests go on from here, so texts are read once and never shuffled.
    leaves = stored(manifest_leaves(docs, tampered), "manifest-leaves")
    found = build_manifest(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest").asc(), F.col("row").asc()])
    proof = F.array_join(F.transform("path", lambda sides: F.concat(sides["left"], sides["right"])), "")
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
