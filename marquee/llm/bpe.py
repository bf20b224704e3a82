"""Byte-level BPE: text to token ids and back, by replaying merges over all distinct words at once.

Instead of merging word by word, the distinct pre-tokens of a slice of the corpus are laid out in one row
of symbols. An inverted index leads from each mergeable pair to the places where it stands; merges are then
applied in rank order, and each one looks only at the neighbours of the places it touched.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import add_columns, lists_of, texts_of
from marquee.llm.pretokens import WordEncoder, take_runs

_SHIFT = 32
_END, _GONE = -1, -2
_BREAK, _BREAK_BYTE = 255, b"\xff"  # between words; this byte never occurs in UTF-8


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """The merges of a vocabulary, ready to be replayed over many words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merged: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << _SHIFT | right] = rank
        self.symbols = np.array([ranks[bytes([b])] for b in range(_BREAK)] + [_END])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self.byte_pairs[_BREAK] = self.byte_pairs[:, _BREAK] = -1

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The token ids of each word."""
        if not words:
            return []
        row = np.frombuffer(b"".join(w.encode() + _BREAK_BYTE for w in words), np.uint8)
        symbols = self.symbols[row].tolist()
        self._replay(symbols, self._index(row))
        out, word_ids = [], []
        for symbol in symbols:
            if symbol >= 0:
                word_ids.append(symbol)
            elif symbol == _END:
                out.append(word_ids)
                word_ids = []
        return out

    def _index(self, row: np.ndarray) -> dict[int, list[int]]:
        """Where each merge of two single bytes applies."""
        ranks = self.byte_pairs[row[:-1], row[1:]]
        places = np.flatnonzero(ranks >= 0)
        places = places[np.argsort(ranks[places], kind="stable")]
        found, starts = np.unique(ranks[places], return_index=True)
        return {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(places, starts[1:]))}

    def _replay(self, symbols: list[int], places: dict[int, list[int]]) -> None:
        """Apply all merges in place, from the index of the first ones on; a merged right half is marked as gone.

        Every word ends with _END, which merges with nothing, so neighbours can be read without bounds.
        """
        merged, size = self.merged.get, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            here = sorted(places.pop(rank, ()))
            high = rank << _SHIFT
            for done, i in enumerate(here, 1):
                first = symbols[i]
                if first < 0:
                    continue
                j = after[i]
                if merged(first << _SHIFT | symbols[j]) != rank:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = rank, _GONE
                after[i] = k = after[j]
                before[k] = i
                lower = False
                h = before[i]
                for at, found in ((i, merged(high | symbols[k])), (h, merged(symbols[h] << _SHIFT | rank))):
                    if found is not None:
                        if found in places:
                            places[found].append(at)
                        else:
                            places[found] = [at]
                            heapq.heappush(waiting, found)
                        lower |= found < rank
                if lower and done < len(here):  # an earlier merge became possible: it goes first
                    places[rank] = here[done:]
                    heapq.heappush(waiting, rank)
                    break


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, shared by all tasks of a worker process."""
    return WordEncoder(MergeReplay(read_ranks(path)).encode_words)


class Spelling:
    """What each token id stands for, laid out so that long id lists are written out at once."""

    def __init__(self, pieces: dict[int, bytes]):
        size = max(pieces, default=-1) + 1
        lengths = np.zeros(size + 1, np.int64)
        for i, piece in pieces.items():
            lengths[i] = len(piece)
        self.lengths, self.starts = lengths[:size], np.concatenate([[0], np.cumsum(lengths)])[:size]
        self.flat = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)

    def write(self, ids: np.ndarray) -> bytes:
        return take_runs(self.flat, self.starts[ids], self.lengths[ids]).tobytes()


@lru_cache(maxsize=1)
def _spelling(path: str) -> Spelling:
    return Spelling({rank: token for token, rank in read_ranks(path).items()})


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_bpe(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `token_ids` (array of int): the whole text as tokens, without special tokens.

    `ranks_path` names the vocabulary file, readable on every machine. No shuffle: each task encodes the
    distinct pre-tokens of its own slice. A null or empty text gives an empty list. A column that is
    already called `token_ids` is replaced; all others are kept, repeated rows too.
    """
    path = ranks_path or default_ranks_path()

    def ids(batch: pa.RecordBatch) -> list[pa.Array]:
        return [lists_of(*word_encoder(path).encode(texts_of(batch)))]

    return add_columns(docs, "token_ids array<int>", ids)


def decode_ids(ids: np.ndarray, ranks_path: str) -> bytes:
    """The bytes that token ids stand for."""
    return _spelling(ranks_path).write(ids)


def decode_bpe(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `decoded` (binary): the bytes that `token_ids` stand for; null ids give no bytes."""
    path = ranks_path or default_ranks_path()

    def text(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([decode_ids(ids, path) for ids in id_arrays(batch)], pa.binary())]

    return add_columns(encoded, "decoded binary", text)


def id_arrays(batch: pa.RecordBatch, column: str = "token_ids") -> list[np.ndarray]:
    """Each row's ids as an array without copying them into Python objects; null counts as empty."""
    lists = batch.column(column)
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets, missing = lists.offsets.to_numpy(), lists.is_null().to_numpy(zero_copy_only=False)
    return [values[0:0] if gone else values[a:b] for a, b, gone in zip(offsets, offsets[1:], missing)]
