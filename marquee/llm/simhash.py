"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of
from marquee.llm.components import connected_components
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

BITS = 64
TILE = 1024          # fingerprints compared as one block, a multiple of 64
WIDE_BUCKET = 8192   # buckets beyond this are divided by further bits


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case. A bit is set when over half of
    the shingle hashes (XXH64, seed 42; repeats count) have it. A shorter text is one shingle; without
    words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, digest = [0, *ends], xxhash.xxh64_intdigest
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint` (bigint) of each whole text; a null text counts as empty."""
    def prints(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([fingerprint(t, shingle_words) for t in texts_of(batch)], pa.int64())]

    return add_columns(docs, "fingerprint bigint", prints)


def block_masks(bits: list[int], max_bits: int) -> list[int]:
    """Masks of two blocks each, so that fingerprints within `max_bits` agree under at least one of them.

    `bits` are cut into `max_bits` + 2 blocks; that many differing bits leave two blocks alike.
    """
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


class Tile:
    """Up to TILE fingerprints as bit planes: word w of plane b holds bit b of fingerprints 64w to 64w+63."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        padded = np.zeros((-(-len(prints) // 64) * 64, BITS), np.uint8)
        padded[:len(prints)] = bits
        self.planes = np.packbits(np.ascontiguousarray(padded.T), axis=1, bitorder="little").view(np.uint64)
        self.spread = (-bits.astype(np.int64)).view(np.uint64)  # each bit over a whole word, for comparing


def close_pairs(rows: Tile, columns: Tile, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `rows` and `columns` of all fingerprints that differ in at most `max_bits` bits.

    One operation on a word adds a differing bit to 64 distances at once: their counters are stored as bit
    planes too, and a bit is carried from one to the next. A row whose distances are all over the limit is
    given up, and so is the block once no row is left.
    """
    width = len(columns.prints)
    live = np.arange(len(rows.prints))
    valid = np.packbits(np.arange(columns.planes.shape[1] * 64) < width, bitorder="little").view(np.uint64)
    over = np.broadcast_to(~valid, (len(live), len(valid))).copy()
    if rows is columns:  # each pair once, and no fingerprint with itself
        upto = np.arange(columns.planes.shape[1] * 64)[None, :] <= live[:, None]
        over |= np.packbits(upto, axis=1, bitorder="little").view(np.uint64)
    counters = [np.zeros_like(over) for _ in range(max(1, max_bits.bit_length()))]

    def beyond() -> np.ndarray:
        more, same = over.copy(), ~np.uint64(0)
        for k in reversed(range(len(counters))):
            if max_bits >> k & 1:
                same = same & counters[k]
            else:
                more |= same & counters[k]
                same = same & ~counters[k]
        return more

    for plane in range(BITS):
        carry = columns.planes[plane][None, :] ^ rows.spread[live, plane][:, None]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        over |= carry
        if plane % 8 == 7:
            kept = (beyond() != ~np.uint64(0)).any(axis=1)
            if not kept.any():
                return live[:0], live[:0]
            if kept.mean() < 0.7:
                live, over, counters = live[kept], over[kept], [c[kept] for c in counters]
    near = np.unpackbits((~beyond()).view(np.uint8), axis=1, bitorder="little")
    row, column = np.nonzero(near)
    return live[row], column


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same nodes: each node with the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        new = least.copy()
        np.minimum.at(new, left, least[right])
        np.minimum.at(new, right, least[left])
        new = new[new]
        if (new == least).all():
            own = least != np.arange(len(nodes))
            return nodes[own], nodes[least[own]]
        least = new


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in at most `max_bits` bits.

    `prints` has `fingerprint` and `id` (bigint), each fingerprint once. Fingerprints meet in buckets that
    agree in two blocks of bits. A wide bucket is divided again by two blocks of its other bits, which
    bounds its size by the bits left. Not every pair is returned, but enough to join what belongs together.
    """
    masks, finer = block_masks(list(range(BITS)), max_bits), {}
    for mask in masks:
        free = [b for b in range(BITS) if not mask >> b & 1]
        finer[_signed(mask)] = [_signed(mask | m) for m in block_masks(free, max_bits)]

    def key() -> F.Column:
        return F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")

    met = prints.select("fingerprint", "id", F.explode(F.array(*[F.lit(m) for m in finer])).alias("mask"))
    met = met.select("*", key())
    wide = met.groupBy("mask", "bucket").count().where(F.col("count") > WIDE_BUCKET).drop("count")
    divided = F.create_map(*[x for m, inner in finer.items()
                             for x in (F.lit(m), F.array(*[F.lit(i) for i in inner]))])
    crowded = met.join(wide, ["mask", "bucket"]).select(
        "fingerprint", "id", F.explode(divided[F.col("mask")]).alias("mask"))
    met = met.join(wide, ["mask", "bucket"], "left_anti").unionByName(crowded.select("*", key()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _compare_sorted(batches, max_bits):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    together = met.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket")
    return together.mapInArrow(compare, "a bigint, b bigint").distinct()


def _tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The sorted rows of a partition, TILE at a time."""
    rest: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        rest.append(batch.to_pandas())
        size += batch.num_rows
        if size >= TILE:
            rows = pd.concat(rest, ignore_index=True)
            whole = size - size % TILE
            yield from (rows[at:at + TILE] for at in range(0, whole, TILE))
            rest, size = [rows[whole:]], size - whole
    if size:
        yield pd.concat(rest, ignore_index=True)


def _compare_sorted(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[tuple]:
    """Links from comparing each tile with itself and with earlier tiles that hold the same bucket."""
    earlier: list[tuple[Tile, np.ndarray]] = []
    bucket = None
    for rows in _tiles(batches):
        tile, ids = Tile(rows["fingerprint"].to_numpy(np.int64).copy()), rows["id"].to_numpy(np.int64)
        ends = [tuple(rows[["mask", "bucket"]].iloc[i]) for i in (0, -1)]
        if ends[0] != bucket:
            earlier = []
        left, right = [], []
        for other, other_ids in [*earlier, (tile, ids)]:
            a, b = close_pairs(other, tile, max_bits)
            left.append(other_ids[a])
            right.append(ids[b])
        a, b = np.concatenate(left), np.concatenate(right)
        if len(a):
            yield spanning_links(a, b)
        earlier = [*(earlier if ends[0] == ends[1] else []), (tile, ids)]
        bucket = ends[1]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (bigint) and `component_id`.

    Documents are linked when their fingerprints differ in at most `max_bits` bits, and `component_id` is
    the smallest doc_id reachable over links, the document's own included. Texts without words share the
    fingerprint 0 and are linked like any others. Repeated rows stay; a row without doc_id gets the
    component of its fingerprint, null if no row with a doc_id reaches it. An empty table gives no rows.
    """
    run = new_run_dir(docs.sparkSession, "simhash")
    prints = write_version(add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"),
                           run, "fingerprints")
    components = group_fingerprints(prints, max_bits)
    return prints.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def group_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """`fingerprint` and `component_id` (see `near_duplicates`) for each distinct fingerprint of `prints`.

    Fingerprints are linked by themselves, so rows without a doc_id join others as well as any.
    """
    run = new_run_dir(prints.sparkSession, "simhash-groups")
    distinct = write_version(prints.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("bigint")).alias("id")),
                             run, "distinct")
    found = connected_components(link_fingerprints(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    grouped = distinct.join(found, distinct.fingerprint == found.node, "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(least, "component").select("fingerprint", "component_id")
