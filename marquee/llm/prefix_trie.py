"""Which conversations begin alike, and how much text they share: a prefix trie over any number of them.

All distinct conversations are sorted by their turns, so that those with a common beginning stand together, and
cut into shards. A shard writes the trie of its conversations as balanced parentheses: every node opens when
the first conversation that has it comes and closes after the last. Figures of a subtree are then differences
of running sums between its two parentheses. Only nodes on the first and last path of a shard can reach into
the neighbouring shards; their figures add up over the shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.functions.ordering import with_global_position
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

TURN = 16        # bytes of a turn's digest
SHARD = 2048     # distinct conversations of a shard
EXCESS_BLOCK = 256
TURNS = "array<struct<digest string, size bigint>>"
_DISTINCT = "turns binary, sizes array<bigint>, conv_id bigint, n bigint, ends_sha256 string"
_NODES = ("node binary, parent binary, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved bigint, ends_sha256 string")


class Parentheses:
    """A tree as balanced parentheses, one pair per node in the order of a walk from the root.

    `excess` says how many pairs are open after each parenthesis; the least excess of every block tells which
    blocks can be skipped when a closing parenthesis is looked for.
    """

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        self.excess = np.cumsum(np.where(opening, 1, -1))
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(opening), EXCESS_BLOCK))
        self.opened = np.cumsum(opening)                            # nodes up to each place
        self.leaves = np.cumsum(opening & ~np.append(opening[1:], True))  # pairs with nothing between, up to each place

    def close(self, at: int) -> int:
        """Where the parenthesis that opens at `at` is closed."""
        outside, block = self.excess[at] - 1, at // EXCESS_BLOCK
        end = (block + 1) * EXCESS_BLOCK
        found = self.excess[at:end] == outside
        if not found.any():
            block += 1 + int(np.argmax(self.least[block + 1:] <= outside))
            at = block * EXCESS_BLOCK
            found = self.excess[at:at + EXCESS_BLOCK] == outside
        return at + int(np.argmax(found))


def _shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many turns two conversations have in common from the start; -1 if one is missing, so not even the root."""
    if one is None or other is None:
        return -1
    longest = min(len(one), len(other)) // TURN
    low, high = 0, longest
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[:middle * TURN] == other[:middle * TURN] else (low, middle - 1)
    return low


def _prefix_names(turns: bytes, depth: int) -> list[bytes]:
    """A name for each of the first nodes on a conversation's path, the same in every shard."""
    names, seen = [], sha256()
    for at in range(depth + 1):
        names.append(seen.digest()[:TURN])
        seen.update(turns[at * TURN:(at + 1) * TURN])
    return names


def _shard_nodes(shard: pa.Table, schema: pa.Schema) -> pa.Table:
    """The nodes of the trie of a shard's conversations.

    The shard comes with the conversations before and after it, which tell the nodes that it shares with its
    neighbours. These get a name to be merged by. A shared node counts as new only in the first shard that has it.
    """
    rows = shard.sort_by("position").to_pylist()
    own = [r for r in rows if r["home"]]
    if not own:
        return schema.empty_table()
    before, after = (None if r["home"] else r["turns"] for r in (rows[0], rows[-1]))
    opening, path, last = [], [], None
    depths, sizes, parents, least, ended, digests = [], [], [], [], [], []
    for row in own:
        common, length = _shared_turns(last, row["turns"]), len(row["turns"]) // TURN
        opening += [False] * (len(path) - common - 1) + [True] * (length - common)
        del path[common + 1:]
        for depth in range(common + 1, length + 1):
            parents.append(path[-1] if path else -1)
            path.append(len(depths))
            depths.append(depth)
            sizes.append(row["sizes"][depth - 1] if depth else 0)
        new = length - common
        least += [row["conv_id"]] * new
        ended += [0] * (new - 1) + [row["n"]]
        digests += [None] * (new - 1) + [row["ends_sha256"]]
        last = row["turns"]
    tree = Parentheses(np.array(opening + [False] * len(path)))

    left, right = _shared_turns(before, own[0]["turns"]), _shared_turns(last, after)
    opens = np.flatnonzero(tree.opening)
    closes = np.fromiter(map(tree.close, opens.tolist()), np.int64, len(opens))
    nodes = np.arange(len(opens))
    behind = tree.opened[closes]  # the first node after each subtree

    def in_subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[behind] - sums[nodes]

    n_convs, size, parent, new = in_subtree(np.array(ended)), np.array(sizes), np.array(parents), nodes > left
    n_leaves = tree.leaves[closes] - np.where(opens > 0, tree.leaves[opens - 1], 0)
    if right == depths[-1]:  # the last conversation goes on in the next shard
        n_leaves[path] -= 1
    n_children = np.bincount(parent[new & (parent >= 0)], minlength=len(nodes))
    for node in range(len(nodes) - 1, 0, -1):
        least[parents[node]] = min(least[parents[node]], least[node])
    names = dict(enumerate(_prefix_names(own[0]["turns"], left))) if left >= 0 else {}
    names |= dict(zip(path, _prefix_names(last, right))) if right >= 0 else {}
    columns = [[names.get(n) for n in range(len(nodes))], [names.get(p) for p in parents], least,
               [least[p] if p >= 0 and p not in names else None for p in parents], depths, n_convs, n_children,
               n_leaves, in_subtree((n_convs - new) * size), digests]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)


def _merge_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct conversation, from sorted pieces of the lists of those that are equal."""
    def row() -> pa.RecordBatch:
        found = [turns, sizes, conv_id, n, ends.hexdigest()]
        kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(found, kinds)],
                                          ["turns", "sizes", "conv_id", "n", "ends_sha256"])

    turns, sizes, conv_id, n, ends = None, [], 0, 0, sha256()
    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if piece["turns"] != turns:
                done += [row()] if turns is not None else []
                turns, sizes, conv_id, n, ends = piece["turns"], piece["sizes"], piece["least"], 0, sha256()
            ends.update(("," * (n > 0) + piece["ids"]).encode())
            n += piece["n"]
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
    if turns is not None:
        yield row()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """`conv_id` and `turns` (digest and UTF-8 bytes of each turn in order) of every conversation.

    `conversations` has a row per turn: `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns
    without a number come first, and turns with the same number are ordered by role and text. A null role or
    text counts as empty. Rows without a conv_id belong to no conversation and are left out. A conversation is
    held by one task as digests only, never as text.
    """
    said = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    digest = F.concat(F.octet_length("said.role"), F.lit(":"), "said.role", "said.text")
    same = conversations.where("conv_id is not null").groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_list(said)).alias("same"))
    turns = same.select("conv_id", "turn", F.posexplode("same").alias("at", "said")).select(
        "conv_id", F.struct("turn", "at", F.substring(F.sha2(digest, 256), 1, 2 * TURN).alias("digest"),
                            F.octet_length("said.text").cast("bigint").alias("size")).alias("turn"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.withColumn("turns", F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).cast(TURNS))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (`conv_id`, `turns` as `conversation_turns` gives them).

    `conv_id` is the smallest one that begins so, `depth` the number of turns, `parent_conv_id` the parent's
    `conv_id` (null for the root, which has no turns). `n_convs` conversations begin so. The node has `n_children`
    and its subtree `n_leaves` nodes without children. `saved` is the size of text that is stored once instead of
    for each conversation, over the subtree. `ends_sha256` is a digest of the ids of the conversations that end
    here, ascending and separated by commas. Each conv_id must stand in one row. Without conversations there
    are no nodes. Equal conversations are put together before they are sorted, however many they are.
    """
    spark, run = conversations.sparkSession, new_run_dir(conversations.sparkSession, "prefix-trie")
    pieces = conversations.groupBy(F.unhex(F.array_join("turns.digest", "")).alias("turns"),
                                   F.shiftright("conv_id", 12).alias("piece")).agg(
        F.first("turns.size").alias("sizes"), F.min("conv_id").alias("least"), F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    distinct = pieces.repartition("turns").sortWithinPartitions("turns", "piece").mapInArrow(_merge_copies, _DISTINCT)
    placed = with_global_position(write_version(distinct, run, "distinct"), [F.asc("turns")])

    home, at = F.expr(f"(position - 1) div {SHARD}"), (F.col("position") - 1) % SHARD
    shards = F.array_compact(F.array(home, F.when((at == 0) & (home > 0), home - 1), F.when(at == SHARD - 1, home + 1)))
    dealt = placed.withColumn("home", home).withColumn("shard", F.explode(shards)).withColumn(
        "home", F.col("home") == F.col("shard"))
    schema = to_arrow_schema(spark.createDataFrame([], _NODES).schema)

    def build(shard: pa.Table) -> pa.Table:
        return _shard_nodes(shard, schema)

    nodes = write_version(dealt.groupBy("shard").applyInArrow(build, _NODES), run, "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"),
        F.first("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    merged = write_version(shared, run, "shared")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    return nodes.where("node is null").union(merged).join(names, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
