"""Merkle manifest of a table: one digest for every row, folded into one root.

Rows are the leaves of one tree per group (such as a language), in order of their id; every
``FANOUT`` neighbouring nodes are hashed into one.  The groups' roots are folded likewise
into the root of the whole table.  Whoever holds the root can check any single row with its
proof: the digests beside the row's way up.

Only every ``STORED_EVERY``-th level is written.  A proof needs the levels between as well;
they are hashed again from the stored level below, one aligned subtree of at most
``FANOUT ** STORED_EVERY`` nodes at a time, and dropped once the subtree's proofs are out.
No tree and no level is ever in one task, however large its group is.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from gridlens.llm.tables import wider_schema, written
from gridlens.session import ship_package

FANOUT = 8
STORED_EVERY = 3
SUBTREE = FANOUT ** STORED_EVERY
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the groups' trees, leaves first, and of the tree over their roots."""
    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole table; None if it has no rows."""
        row = self.top[-1].first()
        return row and row["digest"]


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of the values, each with its length in bytes before it; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _subtree(digests: list[str], size: int) -> list[list[str]]:
    """The levels above some nodes, up to the next stored level or the root; the level has ``size`` nodes."""
    levels = [digests]
    while len(levels) <= STORED_EVERY and size > 1:
        below = levels[-1]
        levels.append([_hash(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _numbered(nodes: DataFrame, name: str) -> DataFrame:
    """Number the nodes of each tree by ``place`` and digest, and add the tree's ``size``.

    Sorted ranges are written once; a node's number is its place in its range plus the nodes
    of the ranges before, so no tree passes through one task.
    """
    order = ["tree", "place", "digest", "tie"]
    nodes = written(nodes.withColumn("tie", F.monotonically_increasing_id()), name)
    ranges = written(nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("place", "tie")
                     .withColumn("row_id", F.monotonically_increasing_id()), f"{name}-sorted")
    part = F.shiftright("row_id", 33)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("tree", part.alias("part")).agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(tree).alias("size")))
    return (ranges.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("pos", F.col("row_id") + F.col("shift")).drop("part", "row_id", "shift"))


def _fold(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("pos")
    size = nodes["size"][0].as_py()
    top = _subtree(nodes["digest"].to_pylist(), size)[-1]
    return pa.table({"tree": nodes["tree"][:1], "size": [-(-size // SUBTREE)],
                     "pos": [nodes["pos"][0].as_py() // SUBTREE], "digest": top})


def _block() -> Column:
    return F.floor(F.col("pos") / SUBTREE).alias("block")


def _stored_levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The leaves and every ``STORED_EVERY``-th level above, to the roots."""
    levels = [written(leaves, f"{name}-leaves")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        nodes = levels[-1].select("tree", "size", "pos", "digest")
        levels.append(written(nodes.groupBy("tree", _block()).applyInArrow(
            _fold, "tree string, size long, pos long, digest string"), f"{name}-level"))
        size = -(-size // SUBTREE)
    return levels


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", key: str = "doc_id",
                   keep: tuple[str, ...] = ("doc_id",)) -> Manifest:
    """Hash every row's ``fields`` and fold them, in order of ``key``, into one tree per ``group``.

    Null groups are a group of their own, the first; null keys come first in their group, and
    rows with the same key are in order of their digests, so the order of the input does not
    matter.  The columns in ``keep`` stay with the leaves.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(key).alias("place"), row_digest(*map(F.col, fields)).alias("digest"),
                         F.struct(*keep).alias("row"))
    groups = _stored_levels(_numbered(leaves, "manifest"), "manifest")
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest",
                              F.struct("tree").alias("row"))
    return Manifest(groups, _stored_levels(_numbered(roots, "manifest-top"), "manifest-top"))


def _regenerate(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of the nodes of one subtree, from the proof of its top node."""
    nodes = nodes.sort_by("pos")
    beside = []
    for level in _subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py())[:-1]:
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        beside.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
    rest = [(step["before"], step["after"]) for step in above["proof"][0].as_py()]
    steps = []
    for i in range(nodes.num_rows):
        steps += [sides[i // FANOUT ** k] for k, sides in enumerate(beside)]
        steps += rest
    pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
    ends = np.arange(nodes.num_rows + 1, dtype=np.int32) * (len(beside) + len(rest))
    return (nodes.drop_columns(["size", "block"])
            .append_column("subroot", pa.array(above["subroot"].to_pylist() * nodes.num_rows, pa.string()))
            .append_column("root", pa.array(above["root"].to_pylist() * nodes.num_rows, pa.string()))
            .append_column("proof", pa.ListArray.from_arrays(pa.array(ends), pairs)))


def _descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Carry the proofs of the top nodes down to the leaves, one stored level at a time."""
    for nodes in levels[-2::-1]:
        schema = wider_schema(nodes.drop("size"), subroot=T.StringType(), root=T.StringType(), proof=PROOF)
        proofs = (nodes.withColumn("block", _block()).groupBy("tree", "block")
                  .cogroup(proofs.select("tree", "pos", "subroot", "root", "proof").groupBy("tree", "pos"))
                  .applyInArrow(_regenerate, schema))
    return proofs


def extract_proofs(manifest: Manifest) -> DataFrame:
    """The proof of every row: ``row, leaf, subroot, root, proof``.

    ``row`` holds the kept columns and ``subroot`` the root of the row's group.  A step of the
    proof has the digests before and after the node on the row's way up, lowest level first.
    """
    none = F.array().cast(PROOF).alias("proof")
    top = manifest.top[-1].select("tree", "pos", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none)
    heads = _descend(manifest.top, top).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root",
        "proof")
    return _descend(manifest.groups, heads).select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to; it differs from the true one if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))
