"""A manifest that proves each row of a dataset belongs to it, unchanged.

Rows are the leaves of hash trees, one tree for each value of a column; the
roots of these trees are the leaves of one last tree, whose root stands for the
whole dataset. A row's proof lists the siblings on its way to that root, so one
row can be checked without reading any other.

Proofs are gathered by pointer jumping. Every node first knows the step to its
parent. Each round then joins the nodes with those that their path has reached
and appends their paths, so the distance covered doubles and a tree of a billion
rows takes five joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chunkwise.functions import names
from chunkwise.llm.common import free_name, refuse_clashes, stage
from chunkwise.operators.position import with_positions
from chunkwise.workspace import fresh_dir

BLOCK_LEVELS = 10  # levels that one task folds at a time, over 1,024 nodes
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# How a node meets its parent: alone, or with a sibling whose digest follows.
ALONE, SIBLING_LEFT, SIBLING_RIGHT = b"\0", b"\1", b"\2"
_NODES = "tree string, level int, place long, total long, step binary, digest binary"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    framed = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(f, F.lit("-")) for f in framed)), 256)


def _joined(*digests: bytes) -> bytes:
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def _fold_block(level: int):
    """Fold up to 1,024 neighbouring nodes of one tree: their steps upwards, and the node they end in."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, total = (block[c][0].as_py() for c in ("tree", "place", "total"))
        nodes, at, rows = block["digest"].to_pylist(), level, []
        while total > 1 and at < level + BLOCK_LEVELS:
            parents = []
            for i in range(0, len(nodes), 2):
                pair = nodes[i : i + 2]
                parents.append(_joined(*pair))
                steps = [SIBLING_RIGHT + pair[1], SIBLING_LEFT + pair[0]] if len(pair) > 1 else [ALONE]
                rows += [(at, place + i + k, total, step, None) for k, step in enumerate(steps)]
            nodes, at, place, total = parents, at + 1, place // 2, (total + 1) // 2
        rows.append((at, place, total, None, nodes[0]))
        columns = [pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
        return pa.table([pa.array([tree] * len(rows), pa.string()), *columns],
                        names=["tree", "level", "place", "total", "step", "digest"])

    return run


def tree_paths(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Roots (``tree, digest``) and leaf paths (``tree, place, path``) of hash trees.

    ``leaves`` has ``tree``, ``place`` (from 0, without gaps), ``total`` (leaves of the
    tree) and a binary ``digest``; ``largest`` is the greatest ``total``. Two neighbours
    make a parent, a last one without neighbour makes one alone. A tree of one leaf is
    its own root and has no path.
    """
    height, level, rounds = max(largest - 1, 0).bit_length(), 0, []
    while not rounds or level < height:
        block = F.shiftright("place", BLOCK_LEVELS).alias("block")
        rounds.append(stage(leaves.groupBy("tree", block).applyInArrow(_fold_block(level), _NODES), "tree-nodes"))
        level += BLOCK_LEVELS
        leaves = rounds[-1].where("digest IS NOT NULL AND total > 1").select("tree", "place", "total", "digest")
    nodes = rounds[0]
    for more in rounds[1:]:
        nodes = nodes.union(more)
    roots = nodes.where("digest IS NOT NULL AND total = 1").select("tree", "digest")

    paths, reach = nodes.where("step IS NOT NULL").select("tree", "level", "place", F.col("step").alias("path")), 1
    while reach < height:
        ends = paths.where(F.col("level") % (2 * reach) == reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("place").alias("ancestor"), F.col("path").alias("rest"))
        starts = paths.where(F.col("level") % (2 * reach) == 0).withColumn("ancestor", F.shiftright("place", reach))
        longer = F.concat("path", F.coalesce("rest", F.lit(b"")))
        paths = starts.join(ends, ["tree", "level", "ancestor"], "left").select("tree", "level", "place", longer.alias("path"))
        paths, reach = stage(paths, "tree-paths"), reach * 2
    return roots, paths.where("level = 0").select("tree", "place", "path")


def _steps(path: bytes):
    at = 0
    while at < len(path):
        side = path[at : at + 1]
        size = 0 if side == ALONE else 32
        yield side, path[at + 1 : at + 1 + size]
        at += 1 + size


def fold_path(leaf: str, path: bytes) -> str:
    """The root that a leaf and its path lead to; it is the dataset's only if neither was changed."""
    node = bytes.fromhex(leaf)
    for side, sibling in _steps(path):
        node = _joined(*{ALONE: (node,), SIBLING_LEFT: (sibling, node), SIBLING_RIGHT: (node, sibling)}[side])
    return node.hex()


def path_digest(path: bytes) -> str:
    """One digest of all siblings on a path, from the leaf upwards."""
    return _joined(*(sibling for side, sibling in _steps(path) if side != ALONE)).hex()


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, path: pd.Series) -> pd.Series:
    """:func:`fold_path` over columns."""
    return pd.Series([fold_path(x, p) for x, p in zip(leaf, path)], dtype=object)


@F.pandas_udf(StringType())
def proof_digest(path: pd.Series) -> pd.Series:
    """:func:`path_digest` over a column."""
    return pd.Series([path_digest(p) for p in path], dtype=object)


def build_manifest(
    rows: DataFrame, columns: Sequence[str] = ROW_COLUMNS, tree_col: str = "lang", order_col: str = "doc_id",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The ``carry`` columns of every row with its ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the digest of ``columns``. Rows of equal ``tree_col`` (null is a value of
    its own) form one tree along ``order_col``, nulls first; rows that tie there follow
    their digests, so repeated rows and the order of the input change nothing. ``subroot``
    is that tree's root and ``root`` the dataset's. ``path`` is the proof that
    :func:`fold_path` checks. An empty table gives no rows. ``carry`` may not name one of
    the four new columns.
    """
    refuse_clashes(carry, ("leaf", "subroot", "root", "path"))
    spark = rows.sparkSession
    kept = {free_name(rows, f"_kept{i}"): c for i, c in enumerate(carry)}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), names.col(tree_col).cast("string")), F.lit("")).alias("tree"),
        names.col(order_col).alias("_order"), F.unhex(row_digest([names.col(c) for c in columns])).alias("digest"),
        *(names.col(c).alias(k) for k, c in kept.items()))
    leaves = stage(leaves, "leaves")
    order = [F.col("tree").asc(), F.col("_order").asc_nulls_first(), F.col("digest").asc()]
    placed = with_positions(leaves, order, fresh_dir(spark, "leaf-order")).frame
    trees = stage(placed.groupBy("tree").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("total")), "trees")
    placed = placed.join(trees, "tree").withColumn("place", F.col("pos") - F.col("first"))
    largest, n_trees = trees.agg(F.coalesce(F.max("total"), F.lit(0)), F.count(F.lit(1))).first()

    subroots, paths = tree_paths(placed.select("tree", "place", "total", "digest"), largest)
    top = with_positions(subroots, [F.col("tree").asc()], fresh_dir(spark, "subroot-order"), pos_col="place").frame
    top = stage(top.select(F.lit("").alias("one"), "tree", "place", "digest"), "subroots")
    roots, top_paths = tree_paths(
        top.select(F.col("one").alias("tree"), "place", F.lit(n_trees).cast("long").alias("total"), "digest"), n_trees)
    root = roots.first()
    upper = stage(top.join(top_paths.select("place", F.col("path").alias("upper")), "place", "left").select(
        "tree", F.col("digest").alias("subroot"), "upper"), "upper-paths")

    none = F.lit(b"")
    return placed.join(paths, ["tree", "place"], "left").join(upper, "tree").select(
        *(F.col(k).alias(c) for k, c in kept.items()),
        F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root.digest.hex() if root else None).cast("string").alias("root"),
        F.concat(F.coalesce("path", none), F.coalesce("upper", none)).alias("path"))


def check_rows(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Check rows of a copy, given their digests, by the proofs of ``manifest``; no other row is read.

    Adds ``proof_sha256`` (one digest of the proof), ``folded_root`` (where the digest
    leads) and ``verified`` (whether that is the dataset's root).
    """
    checked = manifest.withColumns({"proof_sha256": proof_digest("path"), "folded_root": folded_root(leaf, "path")})
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
