"""Splitting text into pre-tokens and encoding each distinct pre-token once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex

# The split pattern of byte-level BPE vocabularies with about 50,000 tokens.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_exact = regex.compile(SPLIT_PATTERN)
# The same splits for texts of ASCII and accented Latin letters, with the likeliest kind first and the letters
# listed, which is faster. Any other character sends the text to the exact pattern.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
_latin = re.compile(
    rf" [{_LETTERS}]+|[{_LETTERS}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_beyond_latin = re.compile("[^\x00-\x1b\x20-\x7eÀ-ſ]")

CHUNK_CHARS = 1_000_000
ENCODED_CHARS = 2_000_000  # encoded at once: each distinct pre-token among them is looked up only once
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_ENDINGS = [(1, "stmd"), (2, "rvl", "eel")]  # what follows the apostrophe of 's, 't, 'm, 'd, 're, 've and 'll


def split_pretokens(text: str) -> list[str]:
    """All pre-tokens of a text in order; joined they give the text back."""
    return (_exact if _beyond_latin.search(text) else _latin).findall(text)


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """The kind of every character, as the split pattern tells them apart."""
    characters = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(characters), _OTHER, np.uint8)
    for kind, pattern in (_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"):
        for run in regex.finditer(pattern, characters):
            kinds[run.start():run.end()] = kind
    return kinds


def pretokens_of(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pre-tokens of all texts one after another, and how many belong to each text.

    They equal those of `split_pretokens`, but are found for all texts at once and stay in one Arrow array.
    """
    text = "".join(texts)
    data, points = text.encode(), np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds, size = _character_kinds()[points], len(points)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    edge = np.zeros(size + 1, bool)
    edge[0] = edge[ends] = True
    begins = edge.copy()
    begins[1:size] |= kinds[1:] != kinds[:-1]

    # The last white space before a word stands alone, or belongs to the word if it is a plain space.
    space = kinds == _SPACE
    words = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:size]) + 1
    begins[words - 1] = True
    begins[words[points[words - 1] == ord(" ")]] = False

    # An apostrophe that begins a pre-token takes one of a few endings with it.
    marks = np.flatnonzero(points == ord("'"))
    marks = marks[begins[marks]]
    for length, *endings in _ENDINGS:
        here = marks[marks + length < size]
        fits = np.zeros(len(here), bool)
        for ending in zip(*endings):
            fits |= np.logical_and.reduce([
                (points[here + i] == ord(letter)) & ~edge[here + i] for i, letter in enumerate(ending, 1)])
        begins[here[fits] + 1] = False
        begins[here[fits] + 1 + length] = True

    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if len(data) > size:  # from characters to bytes
        starts = np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))[starts]
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)), counts


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """flat[s:s+n] for every start s and length n, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def in_chunks(texts: Iterable[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of at most `chars` characters; a longer text stands alone."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


class _Growing:
    """An array that values are added to; it doubles when full."""

    def __init__(self, kind: type):
        self.values, self.size = np.zeros(1024, kind), 0

    def add(self, new: np.ndarray) -> None:
        if self.size + len(new) > len(self.values):
            self.values = np.resize(self.values, 2 * (self.size + len(new)))
        self.values[self.size:self.size + len(new)] = new
        self.size += len(new)


class WordEncoder:
    """Encodes texts by looking up each pre-token; only those not seen before are encoded.

    `encode_words` gives the ids of each word of a list. The table of known words lives as long as its
    worker process. It keeps the first `limit` words that come, which hold nearly all frequent ones; any others
    are forgotten after the texts that have them. That bounds memory and changes no result.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]], limit: int = 250_000):
        self.encode_words, self.limit = encode_words, limit
        self.number: dict[str, int] = {}
        self._flat, self._starts = _Growing(np.int32), _Growing(np.int64)
        self._starts.add(np.zeros(1, np.int64))
        self._passing: list[str] = []

    def _forget_passing(self) -> None:
        for word in self._passing:
            del self.number[word]
        self._starts.size = len(self.number) + 1
        self._flat.size = int(self._starts.values[len(self.number)])
        self._passing = []

    def _learn(self, words: list[str]) -> None:
        ids, ends = [], []
        for word_ids in self.encode_words(words):
            ids += word_ids
            ends.append(len(ids))
        self._passing += words[max(0, self.limit - len(self.number)):]
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self._starts.add(self._flat.size + np.array(ends, np.int64))
        self._flat.add(np.array(ids, np.int32))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, new words included."""
        if self._passing:
            self._forget_passing()
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0).tolist()
        if missing:
            new = [words[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            numbers[missing] = [self.number[word] for word in new]
        return numbers

    def count(self, words: list[str]) -> np.ndarray:
        """How many ids each word has."""
        numbers = self._numbers(words)
        return self._starts.values[numbers + 1] - self._starts.values[numbers]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many belong to each text."""
        flats, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for chunk in in_chunks(texts, ENCODED_CHARS):
            words, per_text = pretokens_of(chunk)
            words = words.dictionary_encode()
            numbers = self._numbers(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
            lengths = self._starts.values[numbers + 1] - self._starts.values[numbers]
            flats.append(take_runs(self._flat.values, self._starts.values[numbers], lengths))
            upto = np.concatenate([[0], np.cumsum(lengths)])
            counts.append(np.diff(upto[np.cumsum(per_text)], prepend=0))
        return np.concatenate(flats), np.concatenate(counts)
