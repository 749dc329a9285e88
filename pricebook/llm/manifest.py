"""Merkle manifest of a dataset: one root vouches for every row, and each row has a short proof.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last tree. Every node is
labelled with the interval of leaf ranks that it covers, so relations are read off the labels: a node's
parent is the one on the next level whose interval contains it, and its sibling covers what is left of
the parent's interval. Levels are taken in bands. A band's subtrees are small blocks that are hashed
whole; a block's top is a leaf of the band above, to which a join on the interval attaches it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.numbering import numbered
from pricebook.llm.storage import Scratch

# Levels in a band: a block has at most 2 to this power leaves.
BAND = 10

# Node of a tree: the leaf ranks low to high - 1 that it covers, and its digest.
Node = tuple[int, int, str]
# Digests on the way to the root, lowest first, and where each lies: left, right or nowhere.
Proof = tuple[str, str]
LEFT, RIGHT, ALONE = "<", ">", "-"


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    values = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def block_levels(leaves: list[Node], height: int | None) -> list[list[Node]]:
    """All levels of a block, leaves first: ``height`` more, or up to the root if the block is a whole tree."""
    levels = [leaves]
    if height is None:
        height = (len(leaves) - 1).bit_length()
    while len(levels) <= height:
        below = levels[-1]
        pairs = (below[i : i + 2] for i in range(0, len(below), 2))
        levels.append([(pair[0][0], pair[-1][1], _sha256("".join(n[2] for n in pair))) for pair in pairs])
    return levels


def block_proofs(levels: list[list[Node]], above: Proof) -> list[Proof]:
    """Proof of every leaf of a block whose top has the proof ``above``."""
    proofs = [above]
    for parents, nodes in zip(reversed(levels), reversed(levels[:-1])):
        found, inside = [], iter(nodes)
        for (low, high, _), (digests, sides) in zip(parents, proofs):
            # Children lie within the parent's interval; what one leaves of it is its sibling's.
            first = next(inside)
            if first[1] == high:
                found.append((digests, ALONE + sides))
                continue
            second = next(inside)
            found += [(second[2] + digests, RIGHT + sides), (first[2] + digests, LEFT + sides)]
        proofs = found
    return proofs


def fold(leaf: str, siblings: str, sides: str) -> str:
    """The root that a leaf and its proof lead to."""
    at = 0
    for side in sides:
        sibling = siblings[at : at + 64] if side != ALONE else ""
        at += len(sibling)
        leaf = _sha256(sibling + leaf if side == LEFT else leaf + sibling)
    return leaf


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of each block."""
    for rows in batches:
        blocks = zip(*(rows.column(c).to_pylist() for c in ("height", "lows", "highs", "digests")))
        tops = [block_levels(list(zip(*block)), height)[-1][0] for height, *block in blocks]
        low, high, digest = zip(*tops) if tops else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [rows.column("tree"), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(digest, pa.string())],
            names=["tree", "low", "high", "digest"],
        )


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof of each node of a block, from that of the block's top."""
    for rows in batches:
        proofs = []
        names = ("height", "siblings", "sides", "lows", "highs", "digests")
        for height, siblings, sides, *block in zip(*(rows.column(c).to_pylist() for c in names)):
            found = block_proofs(block_levels(list(zip(*block)), height), (siblings, sides))
            proofs.append([{"siblings": digests, "sides": places} for digests, places in found])
        kind = pa.list_(pa.struct([("siblings", pa.string()), ("sides", pa.string())]))
        yield pa.RecordBatch.from_arrays([rows.column("tree"), rows.column("lows"), pa.array(proofs, kind)], names=["tree", "lows", "proofs"])


class Forest:
    """Trees over ``leaves`` (``tree, low, high, digest``), each hashed band by band up to its root."""

    def __init__(self, leaves: DataFrame, scratch: Scratch, name: str, band: int):
        self.bands: list[DataFrame] = []
        self.scratch, self.name = scratch, name
        nodes = leaves
        while True:
            width = 1 << (band * (len(self.bands) + 1))
            node = F.struct("low", "high", "digest")
            blocks = nodes.groupBy("tree", F.floor(F.col("low") / F.lit(width)).alias("block")).agg(
                F.sort_array(F.collect_list(node)).alias("nodes")
            )
            last = F.max("block").over(Window.partitionBy("tree"))
            self.bands.append(scratch.store(
                blocks.withColumn("height", F.when(last > 0, F.lit(band))).select(
                    "tree", "height", *[F.col("nodes")[c].alias(f"{c}s") for c in ("low", "high", "digest")]
                ), f"{name}_band_{len(self.bands)}",
            ))
            nodes = scratch.store(
                self.bands[-1].mapInArrow(_tops, "tree string, low bigint, high bigint, digest string"), f"{name}_tops_{len(self.bands)}"
            )
            if self.bands[-1].where(F.col("height").isNotNull()).isEmpty():
                self.roots = nodes
                return

    def proofs(self, of_roots: DataFrame) -> DataFrame:
        """``tree``, ``low``, ``siblings`` and ``sides`` of every leaf, given those of each tree's root."""
        above = of_roots.withColumn("low", F.lit(0).cast("bigint"))
        for i, blocks in reversed(list(enumerate(self.bands))):
            # A block's top covers the ranks from the block's first one.
            attached = blocks.withColumn("low", F.col("lows")[0]).join(above, ["tree", "low"])
            proved = attached.mapInArrow(
                _proofs, "tree string, lows array<bigint>, proofs array<struct<siblings:string,sides:string>>"
            ).select("tree", F.inline(F.arrays_zip("lows", "proofs")))
            above = proved.select("tree", F.col("lows").alias("low"), "proofs.siblings", "proofs.sides")
            if i:
                above = self.scratch.store(above, f"{self.name}_proofs_{i}")
        return above


def build_manifest(rows: DataFrame, group: str, key: str, scratch: Scratch, band: int = BAND) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and each one's proof: ``siblings`` and ``sides``.

    ``rows`` has a ``leaf`` digest. Leaves of one ``group`` value ascend by ``key``, groups by name; null
    comes first in both, and rows that share a key are ordered by their digest. A group may hold most
    of the rows: it is numbered and hashed in blocks of ``band`` levels. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    placed = scratch.store(
        numbered(rows.withColumn("tree", tree), [key, "leaf"], scratch, "leaves", group="tree").withColumnRenamed("place", "low"),
        "placed",
    )
    leaf = placed.select("tree", "low", (F.col("low") + 1).alias("high"), F.col("leaf").alias("digest"))
    groups = Forest(leaf, scratch, "groups", band)
    subroots = numbered(groups.roots.select(F.col("tree").alias("group_tree"), "digest"), ["group_tree"], scratch, "subroots")
    subroots = scratch.store(subroots.withColumnRenamed("place", "low"), "numbered_subroots")
    top_leaves = subroots.select(F.lit("").alias("tree"), "low", (F.col("low") + 1).alias("high"), "digest")
    top = Forest(top_leaves, scratch, "top", band)
    nothing = F.lit("")
    of_subroots = top.proofs(top.roots.select("tree", nothing.alias("siblings"), nothing.alias("sides")))
    root = top.roots.first()
    known = scratch.store(
        subroots.join(of_subroots, "low").select(
            F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"),
            F.lit(root and root.digest).cast("string").alias("root"), "siblings", "sides",
        ), "proofs_of_subroots",
    )
    proofs = groups.proofs(known.select("tree", "siblings", "sides"))
    return placed.join(proofs, ["tree", "low"]).join(known.select("tree", "subroot", "root"), "tree").drop("tree", "low")


def with_folded_root(manifest: DataFrame, leaf: Column) -> DataFrame:
    """``manifest`` with ``folded_root``: where ``leaf``, a digest taken again, leads by the row's proof."""

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            roots = [fold(*row) for row in zip(*(rows.column(c).to_pylist() for c in ("_leaf", "siblings", "sides")))]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(roots, pa.string())], names=[*kept, "folded_root"]
            )

    kept = manifest.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema)
    return manifest.withColumn("_leaf", leaf).mapInArrow(folded, f"{schema}, folded_root string")
