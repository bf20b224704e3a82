"""Token files: the ids of a whole corpus in document order, compressed, and decodable in parallel.

A dataset has two folders. `frequencies` holds one table of id frequencies over all documents. `blocks`
holds independent blocks of consecutive documents, each coded with that table by a range asymmetric numeral
system: many interleaved states turn frequent ids into few bits. Checkpoints inside a block let its
stretches be decoded side by side, and a checksum tells whether the ids came back right.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.batches import lists_of, texts_of
from marquee.llm.pretokens import WordEncoder

SLICE_ROWS = 512         # documents encoded at once
KNOWN_WORDS = 1_000_000  # words whose ids a worker keeps
BLOCK_IDS = 1 << 19      # a block ends with the document that reaches this many ids
TABLE_BITS = 20          # frequencies add up to 2 ** TABLE_BITS
LANES = 1024             # interleaved states of a block
CHECKPOINTS = 4          # stretches of a block
_LOW = 31                # states stay in [2 ** 31, 2 ** 63) and shed 32 bits at a time
_HEADER = struct.Struct("<4sIIIII")  # mark, ids, lanes, steps between checkpoints, words, checksum
_MARK = b"TOK1"
_BLOCKS = "part int, block int, doc_ids array<bigint>, lengths array<int>, payload binary"


class FrequencyTable:
    """Each id's share of 2 ** TABLE_BITS slots, at least one for every id of the vocabulary."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(frequencies)])[:-1].astype(np.uint64)
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FrequencyTable:
        slots = (1 << TABLE_BITS) - len(counts)
        if slots < 0:
            raise ValueError(f"the vocabulary has over {1 << TABLE_BITS} ids")
        frequencies = 1 + (counts * (slots / max(1, counts.sum()))).astype(np.int64)
        frequencies[int(np.argmax(counts))] += (1 << TABLE_BITS) - int(frequencies.sum())
        return cls(frequencies)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The ids as one block; the last step is filled up with id 0."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    rows = np.zeros(steps * lanes, np.int64)
    rows[:len(ids)] = ids
    rows = rows.reshape(steps, lanes)
    every = max(1, -(-steps // CHECKPOINTS))
    state = np.full(lanes, 1 << _LOW, np.uint64)
    bits, half = np.uint64(TABLE_BITS), np.uint64(32)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        share, start = table.frequencies[rows[step]], table.starts[rows[step]]
        full = state >= share << np.uint64(_LOW - TABLE_BITS + 32)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> half, state)
        whole = state // share
        state = (whole << bits) + (state - whole * share) + start
        if step % every == 0:
            states.append((step, state))
    words.reverse()
    upto = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype("<u4")
    points = b"".join(upto[step].tobytes() + at.astype("<u8").tobytes() for step, at in reversed(states))
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEADER.pack(_MARK, len(ids), lanes, every, int(upto[-1]), check) + points + b"".join(
        w.tobytes() for w in words)


def decode_block(payload: bytes, table: FrequencyTable) -> np.ndarray:
    """The ids of a block; all stretches between checkpoints are decoded at once."""
    mark, size, lanes, every, n_words, check = _HEADER.unpack_from(payload)
    steps = -(-size // lanes)
    points = np.frombuffer(payload, np.dtype([("word", "<u4"), ("state", "<u8", (lanes,))]),
                           -(-steps // every), _HEADER.size)
    words = np.frombuffer(payload, "<u4", n_words, _HEADER.size + points.nbytes)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    state, at = points["state"].astype(np.uint64), points["word"].astype(np.int64)
    out = np.zeros((len(points), every, lanes), np.int32)
    slots, bits, low, half = np.uint64((1 << TABLE_BITS) - 1), np.uint64(TABLE_BITS), np.uint64(1 << _LOW), np.uint64(32)
    for step in range(every):
        slot = state & slots
        out[:, step] = found = table.ids[slot]
        state = table.frequencies[found] * (state >> bits) + slot - table.starts[found]
        short = state < low
        taken = np.cumsum(short, axis=1)
        where = np.minimum(at[:, None] + taken - 1, n_words)
        state = np.where(short, state << half | words[where], state)
        at = at + taken[:, -1]
    ids = out.reshape(-1)[:size]
    if mark != _MARK or zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of the token files is damaged")
    return ids


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    # The words are split already, so the library's model alone merges them; its whole pipeline takes twice the time.
    model, alphabet = Tokenizer.from_file(path).model, _byte_alphabet()

    def encode(words: list[str]) -> Iterator[list[int]]:
        # Byte 255 stands nowhere in UTF-8, so it can separate the words while all are spelled at once.
        spelled = b"\xff".join(map(str.encode, words)).decode("latin-1").translate(alphabet).split(alphabet[255])
        return ([token.id for token in model.tokenize(word)] for word in spelled)

    return WordEncoder(encode, KNOWN_WORDS)


def plain_type(vocabulary: int) -> str:
    """The smallest type for plain ids. A task holds many blocks of them at once, in Spark and in Python."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _in_blocks(batches: Iterable[pa.RecordBatch], path: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    """The documents of a sorted partition as blocks of plain ids."""
    part, block, size = TaskContext.get().partitionId(), 0, 0
    docs: list[int | None] = []
    lengths: list[int] = []
    parts: list[np.ndarray] = []

    def row() -> pa.RecordBatch:
        ids = np.concatenate(parts).tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
             pa.array([lengths], pa.list_(pa.int32())), pa.array([ids])],
            ["part", "block", "doc_ids", "lengths", "payload"])

    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            some = batch.slice(at, SLICE_ROWS)
            ids, counts = _encoder(path).encode(texts_of(some))
            ends = np.cumsum(counts)
            ids = np.insert(ids.astype(kind), ends, end_id)
            for doc, end, count in zip(some.column("doc_id").to_pylist(), ends + np.arange(1, len(ends) + 1), counts):
                docs.append(doc)
                lengths.append(int(count) + 1)
                parts.append(ids[end - count - 1:end])
                size += int(count) + 1
                if size >= BLOCK_IDS:
                    yield row()
                    block, size = block + 1, 0
                    docs, lengths, parts = [], [], []
    if docs:
        yield row()


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer_path: str | None = None) -> None:
    """Encode every whole text, end each with `end_id`, and write all ids to `path` in ascending doc_id order.

    `docs` needs `doc_id` and `text`; rows without an id come first, and rows with the same id are ordered by
    their text. Null and empty texts consist of the end id alone. An empty table gives a dataset without
    blocks. `path` must be new and in a store that all machines reach. The texts are shuffled once, into
    ranges of doc_id; the plain ids are kept beside the dataset until the frequencies are known.
    """
    spark, tokenizer = docs.sparkSession, tokenizer_path or default_tokenizer_path()
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = plain_type(vocabulary)
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    plain = ordered.mapInArrow(lambda batches: _in_blocks(batches, tokenizer, end_id, kind), _BLOCKS)
    plain.write.option("compression", "zstd").parquet(f"{path}/plain")
    plain = spark.read.schema(_BLOCKS).parquet(f"{path}/plain")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # the texts are encoded; a worker that goes on need not keep their words
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for payload in batch.column("payload"):
                counts += np.bincount(np.frombuffer(payload.as_buffer(), kind), minlength=vocabulary)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])

    found = plain.select("payload").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, np.int64)
    for id_, n in found.collect():  # a row for each id of the vocabulary at most
        counts[id_] = n
    table = FrequencyTable.of_counts(counts)
    frequencies = [(i, int(n)) for i, n in enumerate(table.frequencies)]
    spark.createDataFrame(frequencies, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table.frequencies.astype(np.int64))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()
        table = FrequencyTable(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column("payload")[0].as_buffer(), kind)
                yield row.set_column(4, "payload", pa.array([encode_block(ids, table)]))

    plain.mapInArrow(encode, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a dataset: `doc_id`, `start` (ids of all documents before it) and `token_ids`.

    Blocks are decoded independently, in any number of tasks; a damaged one stops the job.
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    frequencies = np.zeros(len(rows), np.int64)
    for id_, n in rows:
        frequencies[id_] = n
    shared = spark.sparkContext.broadcast(frequencies)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda n, x: n + x).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # one row per written range
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("size").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))
    starts = sizes.select("part", "block", within.alias("within")).join(offsets, "part")
    placed = blocks.join(starts.select("part", "block", (F.col("offset") + F.col("within")).alias("start")),
                         ["part", "block"])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = decode_block(batch.column("payload")[i].as_py(), table)
                lengths = np.array(batch.column("lengths")[i].as_py(), np.int64)
                starts = batch.column("start")[i].as_py() + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(starts), lists_of(ids, lengths)],
                    ["doc_id", "start", "token_ids"])

    return placed.select("doc_ids", "lengths", "start", "payload").mapInArrow(
        decode, "doc_id bigint, start bigint, token_ids array<int>")
