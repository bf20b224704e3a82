"""Removal of passages that occur more than once in a corpus, found with suffix automata.

Comparing every document with an automaton of the whole corpus would grow as its square. Instead the corpus
is cut so that equal windows always meet: each window of words belongs to its anchor, the run of a few words
in it with the smallest hash. Neighbouring windows mostly share an anchor and travel as one piece. Pieces
that occur once under an anchor of their own are done. The distinct pieces of every other anchor are dealt into
shards of a bounded size, and each shard goes through one small automaton, which tells how often each window in
it occurs. Windows that occur in several shards of an anchor are found by comparing what the automata hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of
from marquee.llm.decontaminate import merge_spans
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

ANCHOR_WORDS = 8
SHARD = 256  # distinct pieces that share an automaton, about
_ODD = np.uint64(0x9E3779B97F4A7C15)  # the odd 64-bit number next to 2 ** 64 / golden ratio, to mix hashes
_PIECE = "anchor bigint, piece bigint, start int, end int"
_KEY = ["hash_64", "hash_32"]  # two hashes that tell a document from all others, also among many billions


def words_of(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.encode().split()


def pieces_of(words: list[bytes], window: int) -> list[tuple[int, int, int, int]]:
    """(anchor, hash of the words, start, end) of the pieces that hold all windows of a text, each once."""
    count = len(words) - window + 1
    if count < 1:
        return []
    size = min(ANCHOR_WORDS, window)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        grams = grams * _ODD + hashes[k:k + len(grams)]
    grams = (grams ^ grams >> np.uint64(29)) * _ODD
    places = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1).argmin(axis=1) + np.arange(count)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
    ends = np.concatenate([starts[1:], [count]]) + window - 1
    joined, at = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
    anchors = grams[places[starts]].view(np.int64).tolist()
    return [(anchor, hash_of(joined[at[a]:at[b] - 1]), a, b)
            for anchor, a, b in zip(anchors, starts.tolist(), ends.tolist())]


def hash_of(text: bytes) -> int:
    found = xxhash.xxh3_64_intdigest(text)
    return found - (1 << 64) if found >> 63 else found


class SuffixAutomaton:
    """All runs of words in some texts, and how often each occurs."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for exactly the text of `state` and `word`, taken out of `target` if that has more."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Iterable, times: int) -> None:
        """Take in a text that occurs `times` times."""
        last = 0
        for word in words:
            if (target := self.next[last].get(word)) is not None:
                last = self._split(last, word, target)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.next[state][word])
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Let every run also count where a longer one ends with it."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.count[self.link[state]] += self.count[state]

    def windows(self, words: Iterable, window: int) -> Iterator[tuple[int, int]]:
        """(start, state) of each window of a text taken in before; equal windows have the same state."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if end >= window:
                yield end - window, state


def _search_shard(rows: list[tuple[int, int, bytes]], window: int, alone: bool) -> Iterator[tuple]:
    """(piece, start, end, null) of every repeated stretch in the distinct pieces (hash, times, text) of a shard.

    Unless the shard is `alone` under its anchor, also (piece, start, end, hash) of each different window in it.
    """
    automaton, pieces = SuffixAutomaton(), [(piece, times, text.split()) for piece, times, text in rows]
    for _, times, words in pieces:
        automaton.add(words, times)
    automaton.finish()
    seen = set()
    for piece, _, words in pieces:
        repeated = []
        for start, state in automaton.windows(words, window):
            if automaton.count[state] > 1:
                repeated.append((start, start + window))
            if not alone and state not in seen:
                seen.add(state)
                yield piece, start, start + window, hash_of(b" ".join(words[start:start + window]))
        for a, b in merge_spans(repeated):
            yield piece, a, b, None


def _cut_pieces(docs: DataFrame, window: int) -> DataFrame:
    """A row for each piece of each document, with the document's key."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                keys = zip(*(part.column(k).to_pylist() for k in _KEY))
                found = [(*key, *row) for key, text in zip(keys, texts_of(part))
                         for row in pieces_of(words_of(text), window)]
                if found:
                    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, [*_KEY, "anchor", "piece", "start", "end"])

    return docs.mapInArrow(cut, f"hash_64 bigint, hash_32 int, {_PIECE}")


def _read_pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted` (document key, anchor, piece, times, pieces, start, end) with the words of each piece as `words`."""
    names = ["anchor", "piece", "times", "pieces"]
    rows = wanted.groupBy(_KEY).agg(F.collect_list(F.struct(*names, "start", "end")).alias("rows"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, rows in zip(texts_of(batch), batch.column("rows")):
                words, rows = words_of(text), rows.as_py()
                columns = [pa.array([r[c] for r in rows], pa.int64()) for c in names]
                columns.append(pa.array([b" ".join(words[r["start"]:r["end"]]) for r in rows], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [*names, "words"])

    return docs.join(rows, _KEY).select("text", "rows").mapInArrow(
        read, "anchor bigint, piece bigint, times bigint, pieces bigint, words binary")


def _search_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """The rows of `_search_shard` for all shards, with their anchor."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []

        def result() -> pa.RecordBatch:
            found = list(_search_shard(rows, window, alone=shard[1] == 1))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            columns = [pa.array([shard[0]] * len(found), pa.int64())]
            columns += [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            return pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "from", "upto", "window"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("anchor", "shards", "shard", "piece", "times", "words"))
            for *at, piece, times, words in zip(*columns):
                if at != shard and rows:
                    yield result()
                    rows = []
                shard = at
                if not rows or rows[-1][0] != piece:  # a repeated row brings its pieces again
                    rows.append((piece, times, words))
        if rows:
            yield result()

    shards = F.ceil(F.col("pieces") / SHARD)
    dealt = pieces.withColumn("shards", shards).withColumn("shard", F.pmod("piece", "shards"))
    together = dealt.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "piece")
    return together.mapInArrow(search, "anchor bigint, piece bigint, from int, upto int, window bigint")


def repeated_stretches(spark: SparkSession, docs: DataFrame, window: int) -> DataFrame:
    """The key and `spans` (start, end in words) of all documents with a window that occurs elsewhere too."""
    run = new_run_dir(spark, "repeats")
    cut = write_version(_cut_pieces(docs, window), run, "pieces")
    distinct = cut.groupBy("anchor", "piece").agg(
        F.count("*").alias("times"), F.min(F.struct(*_KEY, "start", "end")).alias("place"))
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("pieces"))
    stretch = ["anchor", "piece", "from", "upto"]
    shared = distinct.where("times > 1").select(
        "anchor", "piece", F.lit(0).alias("from"), (F.col("place.end") - F.col("place.start")).alias("upto"))
    several = distinct.join(anchors.where("pieces > 1"), "anchor").select("place.*", "anchor", "piece", "times", "pieces")
    searched = write_version(_search_pieces(_read_pieces(docs, several), window), run, "searched")
    windows = searched.where("window is not null")
    in_shards = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1")
    found = shared.union(searched.where("window is null").select(stretch)).union(
        windows.join(in_shards, ["anchor", "window"]).select(stretch))
    found = found.groupBy("anchor", "piece").agg(F.collect_set(F.struct("from", "upto")).alias("found"))
    found = write_version(found, run, "found")  # as a table, so that the join can divide a piece with many copies
    spans = cut.join(found, ["anchor", "piece"]).select(*_KEY, F.explode(F.transform("found", lambda f: F.struct(
        (F.col("start") + f["from"]).alias("start"), (F.col("start") + f["upto"]).alias("end")))).alias("span"))
    return spans.groupBy(_KEY).agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept`: the text without passages that also stand elsewhere.

    A word goes when it lies in `window` consecutive words that start at another place too, in the same
    document or any other; all copies go, the first one included. Words are runs of anything but ASCII white
    space and compared as they are. `kept` joins the remaining words by single spaces. Null and empty texts,
    and those shorter than a window, lose nothing. A repeated row is a copy like any other.
    """
    names = {name: _unused(docs, name) for name in (*_KEY, "spans")}
    *key, found = names.values()
    hashes = dict(zip(_KEY, (F.xxhash64("doc_id", "text"), F.hash("doc_id", "text"))))
    spans = repeated_stretches(docs.sparkSession, docs.select("text", *(h.alias(k) for k, h in hashes.items())), window)
    spans = spans.withColumnsRenamed(names)
    keyed = docs.withColumns({names[k]: h for k, h in hashes.items()})

    def keep(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, removed, kept = [], [], []
        for text, spans in zip(texts_of(batch), batch.column(found).to_pylist()):
            words, at, rest = words_of(text), 0, []
            for a, b in merge_spans((s["start"], s["end"]) for s in spans or ()):
                rest += words[at:a]
                at = b
            rest += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode())
        return [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    return add_columns(keyed.join(spans, key, "left"), "n_words bigint, n_removed bigint, kept string", keep).drop(
        *names.values())


def _unused(df: DataFrame, name: str) -> str:
    """`name`, made longer until `df` has no column of that name."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
