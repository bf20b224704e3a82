"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of a few words. A document that holds a window also holds its rarest
shingle, so that shingle alone (the necessary prefix) is looked up; where it stands gives the only place
the window can start, and the words there decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of

SHINGLE = 3
BLOCK_CHARS = 8_000_000  # benchmark text indexed and sent to the tasks at once
_FOUND = "n_words bigint, hit_spans array<struct<start:int,end:int>>, item_ids array<string>"
# ASCII letters in lower case, digits and all bytes beyond ASCII belong to words; the rest separates them.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class WindowIndex:
    """The windows of some benchmark items, to be found by their rarest shingle."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[bytes, set[str | None]] = defaultdict(set)
        for item, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)], np.int64)
            for at in range(max(1, len(ids) - window + 1) if len(ids) else 0):
                self.windows[ids[at:at + window].tobytes()].add(item)
        self.lengths = sorted({min(SHINGLE, len(w) // 8) for w in self.windows})

    def shingles(self, ids: np.ndarray, length: int) -> np.ndarray:
        """A number for each run of `length` known words, -1 where a word is not in the benchmark."""
        count = max(0, len(ids) - length + 1)
        keys, known = np.zeros(count, np.int64), np.ones(count, bool)
        for k in range(length):
            part = ids[k:k + count]
            keys, known = keys * len(self.vocabulary) + part, known & (part >= 0)
        return np.where(known, keys, -1)

    def ids_of(self, text: str) -> np.ndarray:
        words, find = words_of(text), self.vocabulary.get
        return np.fromiter((find(w, -1) for w in words), np.int64, len(words))

    def all_shingles(self) -> dict[int, np.ndarray]:
        """The sorted shingles of all windows by their length."""
        found: dict[int, set[int]] = {n: set() for n in self.lengths}
        for window in self.windows:
            ids = np.frombuffer(window, np.int64)
            length = min(SHINGLE, len(ids))
            found[length].update(self.shingles(ids, length).tolist())
        return {n: np.array(sorted(keys), np.int64) for n, keys in found.items()}

    def order(self, counts: dict[tuple[int, int], int]) -> None:
        """Give each window its prefix: its rarest shingle in the documents, and where that stands in it."""
        prefixes: dict[int, dict[int, list[tuple[int, bytes]]]] = {n: defaultdict(list) for n in self.lengths}
        for window in self.windows:
            ids = np.frombuffer(window, np.int64)
            length = min(SHINGLE, len(ids))
            keys = self.shingles(ids, length).tolist()
            at = min(range(len(keys)), key=lambda i: (counts.get((length, keys[i]), 0), i))
            prefixes[length][keys[at]].append((at, window))
        self.prefixes = {n: dict(p) for n, p in prefixes.items()}
        self.keys = {n: np.array(sorted(p), np.int64) for n, p in self.prefixes.items()}

    def search(self, text: str) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, (start, end) of every window found, and the items they belong to."""
        ids = self.ids_of(text)
        spans, items = [], set()
        for length, keys in self.keys.items():
            shingles = self.shingles(ids, length)
            for at in np.flatnonzero(is_among(shingles, keys)).tolist():
                for offset, window in self.prefixes[length][int(shingles[at])]:
                    start = at - offset
                    end = start + len(window) // 8
                    if start >= 0 and end <= len(ids) and ids[start:end].tobytes() == window:
                        spans.append((start, end))
                        items |= self.windows[window]
        return len(ids), spans, items


def is_among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _count_shingles(docs: DataFrame, index: WindowIndex) -> dict[tuple[int, int], int]:
    """How often each benchmark shingle occurs in all documents."""
    wanted = index.all_shingles()

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch):
                ids = index.ids_of(text)
                for length, keys in wanted.items():
                    found = index.shingles(ids, length)
                    seen.update((length, k) for k in found[is_among(found, keys)].tolist())
        if seen:
            columns = [pa.array([k[0] for k in seen]), pa.array([k[1] for k in seen]), pa.array(list(seen.values()))]
            yield pa.RecordBatch.from_arrays(columns, ["length", "shingle", "n"])

    found = docs.select("text").mapInArrow(counts, "length bigint, shingle bigint, n bigint")
    return {(r.length, r.shingle): r.n for r in found.groupBy("length", "shingle").agg(F.sum("n").alias("n")).collect()}


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add `n_words`, `hit_spans` (word positions, end exclusive) and `item_ids` (sorted, as strings) to `docs`.

    A hit is any occurrence of `window` consecutive words of one item, or of a whole item that is shorter.
    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case. Null texts have
    no words. Items without an id are found but cannot be listed. The benchmark is indexed in blocks of
    bounded size; the documents pass through one block after another without a shuffle.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size) // BLOCK_CHARS + 1
    found = docs
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == k)
        index = WindowIndex([tuple(r) for r in block.distinct().collect()], window)
        index.order(_count_shingles(docs, index))
        found = _search_block(found, docs.sparkSession.sparkContext.broadcast(index), first=k == 0)
    return found


def _search_block(docs: DataFrame, index, first: bool) -> DataFrame:
    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        words, spans, items = [], [], []
        for i, text in enumerate(texts_of(batch)):
            n, hits, ids = index.value.search(text)
            if not first:
                hits += [(s["start"], s["end"]) for s in batch.column("hit_spans")[i].as_py()]
                ids = ids | set(batch.column("item_ids")[i].as_py())
            words.append(n)
            spans.append([{"start": a, "end": b} for a, b in merge_spans(hits)])
            items.append(sorted(i for i in ids if i is not None))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]

    return add_columns(docs, _FOUND, search)


def hit_words() -> F.Column:
    """Number of words inside `hit_spans`."""
    return F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
