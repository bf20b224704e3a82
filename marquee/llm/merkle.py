"""A manifest that shows whether any row of a dataset was changed: hash trees and a proof for every row.

The digests of all rows are the leaves of one tree per value of a column, and the trees' roots are the leaves
of one more tree, whose root stands for the whole dataset. Two neighbours become one node by hashing their
digests; a node without a right neighbour is hashed alone. A row's proof holds the siblings on its way to
the root: whoever has the row, its proof and the root can check the row without seeing any other.

Proofs are made for blocks of neighbouring leaves. A block first lists the fewest nodes that it can't work out
from its own leaves, gets them in one join, then derives the nodes that its rows share and writes each proof.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ordering import with_global_position
from marquee.llm.batches import lists_of
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

BLOCK_LEVELS = 10  # a block has 2 ** BLOCK_LEVELS leaves
FEW_TREES = 10_000  # up to so many trees, what is known of each is sent to all rows instead of the other way round
STEPS = "array<struct<left string, right string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values, in which no two different rows are written alike: `-` for null, else bytes:value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the manifest's if the row was changed."""
    def parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.coalesce(step["left"], F.lit("")), node, F.coalesce(step["right"], F.lit(""))), 256)

    return F.aggregate(proof, leaf, parent)


def missing_nodes(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) that, with the leaves at `places`, give the root of a tree of `size` leaves."""
    known, level, found = set(places), 0, []
    while size > 1:
        found += [(level, p ^ 1) for p in sorted(known) if p ^ 1 not in known and p ^ 1 < size]
        known, size, level = {p >> 1 for p in known}, size + 1 >> 1, level + 1
    return found


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _upper_nodes(level: int) -> callable:
    """For a block of nodes of `level`: the nodes above them, up to the block's top or the tree's root."""
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, first, size = (block[c][0].as_py() for c in ("tree", "place", "size"))
        nodes, rows = block["digest"].to_pylist(), []
        for above in range(level + 1, level + BLOCK_LEVELS + 1):
            if size == 1:
                break
            nodes, first, size = _parents(nodes), first >> 1, size + 1 >> 1
            if level or size == 1 or above == BLOCK_LEVELS:  # of the lowest blocks only the tops are fetched
                rows += [(tree, above, first + i, size, node) for i, node in enumerate(nodes)]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "level", "place", "size", "digest"])

    return grow


def _requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block of leaves must fetch."""
    for batch in batches:
        rows = [(b["tree"], b["block"], level, place) for b in batch.to_pylist()
                for level, place in missing_nodes(range(b["first"], b["last"] + 1), b["size"])]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                         ["tree", "block", "level", "place"])


def _write_proofs(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """A block's leaves with the proof of each, from the leaves and the nodes fetched for them."""
    block = block.sort_by("place")
    places = block["place"].to_numpy()
    others = {(n["level"], n["place"]): n["digest"] for n in fetched.to_pylist()}
    nodes, first, size, level = block["digest"].to_pylist(), int(places[0]), block["size"][0].as_py(), 0
    left: list[str | None] = []
    right: list[str | None] = []
    used = []
    while size > 1:
        used.append(len(left) + (places >> level) - first)
        before, after = others.get((level, first - 1)), others.get((level, first + len(nodes)))
        left += [None if first + i & 1 == 0 else nodes[i - 1] if i else before for i in range(len(nodes))]
        right += [None if first + i & 1 else nodes[i + 1] if i + 1 < len(nodes) else after for i in range(len(nodes))]
        pairs = [before] * (first & 1) + nodes + [after] * (first + len(nodes) & 1 and after is not None)
        nodes, first, size, level = _parents(pairs), first >> 1, size + 1 >> 1, level + 1
    index = pa.array(np.stack(used, axis=1).ravel() if used else np.zeros(0, np.int64))
    steps = pa.StructArray.from_arrays([pa.array(c, pa.string()).take(index) for c in (left, right)], ["left", "right"])
    offsets = pa.array(np.arange(len(places) + 1, dtype=np.int32) * level)
    return pa.table([block["row"], block["tree"], pa.array(nodes * len(places)), pa.ListArray.from_arrays(offsets, steps)],
                    ["row", "tree", "root", "proof"])


def _prove(leaves: DataFrame, largest: int, run: str, name: str) -> DataFrame:
    """`row`, `tree`, the tree's `root` and the `proof` of each leaf (row, tree, place, size, digest).

    `largest` is the number of leaves of the largest tree; places count from 0 in every tree.
    """
    def blocks(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))

    schema = "tree bigint, level int, place bigint, size bigint, digest string"
    level, below, upper = 0, leaves.drop("row"), leaves.sparkSession.createDataFrame([], schema)
    while largest > 1:
        grown = blocks(below).groupBy("tree", "block").applyInArrow(_upper_nodes(level), schema)
        grown = write_version(grown, run, f"{name}-nodes-{level}")
        upper, level, largest = upper.union(grown), level + BLOCK_LEVELS, -(-largest >> BLOCK_LEVELS)
        below = grown.where((F.col("level") == level) & (F.col("size") > 1)).drop("level")
    leaves = blocks(leaves)
    spans = leaves.groupBy("tree", "block").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                                F.first("size").alias("size"))
    wanted = spans.mapInArrow(_requests, "tree bigint, block bigint, level int, place bigint")
    fetched = wanted.join(upper.drop("size"), ["tree", "level", "place"])
    schema = leaves.select("row", "tree", F.col("digest").alias("root"), F.lit(None).cast(STEPS).alias("proof")).schema
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_write_proofs, schema)


def prove_rows(rows: DataFrame, tree: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add `subroot`, `root` and `proof` to every row.

    `digest` names the column with each row's digest, `tree` the column whose values have a tree each, and
    `order` the one that puts a tree's leaves in order; nulls come first. Rows with equal values there are put in
    order of their digests, and equal digests can change places without any effect. `subroot` is the root of the
    row's tree and `root` that of the whole dataset; `proof` lists, from the leaf up, the sibling on the left or
    right at each step (neither for a lone node). An empty table stays empty; other columns are kept, also if
    they are called like one that this function uses inside. Columns named `subroot`, `root` or `proof` are replaced.
    """
    run = new_run_dir(rows.sparkSession, "manifest")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(F.struct(*kept).alias("row"), F.col(tree).cast("string").alias("name"), F.col(order).alias("at"),
                         F.col(digest).alias("digest"), F.monotonically_increasing_id().alias("number"))
    ordered = [F.asc_nulls_first("name"), F.asc_nulls_first("at"), F.asc("digest"), F.asc("number")]
    placed = with_global_position(write_version(leaves, run, "leaves"), ordered)
    trees = placed.groupBy("name").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    trees = write_version(with_global_position(trees, [F.asc("tree")], "rank"), run, "trees")
    most, n_trees = trees.agg(F.max("size"), F.count("*")).first()

    def of_trees(known: DataFrame) -> DataFrame:
        return F.broadcast(known) if n_trees <= FEW_TREES else known

    leaves = placed.join(of_trees(trees), placed["name"].eqNullSafe(trees["name"])).select(
        "row", "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest")
    proved = write_version(_prove(leaves, most or 0, run, "rows"), run, "proofs")
    subroots = proved.groupBy("tree").agg(F.first("root").alias("digest")).join(trees, "tree").select(
        F.struct("tree").alias("row"), F.lit(0).cast("bigint").alias("tree"), (F.col("rank") - 1).alias("place"),
        F.lit(n_trees).cast("bigint").alias("size"), "digest")
    top = _prove(subroots, n_trees, run, "trees").select(
        F.col("row.tree").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    return proved.join(of_trees(top), "tree").select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                           F.concat("proof", "rest").alias("proof"))
