"""Token counts that follow edits: only the words around a change are split and encoded again.

A document keeps the end of every pre-token and a segment tree of their token counts. An edit replaces the
leaves it touches and renews the sums above them; the root is the new count.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import add_columns, lists_of, texts_of
from marquee.llm.bpe import default_ranks_path, word_encoder
from marquee.llm.pretokens import WordEncoder, in_chunks, split_pretokens

_NEAR = 64  # characters read behind an edit at first, to find where the old splits hold again
# Contact and payment data, and what stands in for it.
PERSONAL_DATA = {
    "[EMAIL]": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "[PHONE]": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}",
    "[CARD]": r"(?<!\d)\d{16}(?!\d)",
    "[IP]": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])",
}


class Edit(NamedTuple):
    """Characters start to end (exclusive) of the stored text become `text`."""

    start: int
    end: int
    text: str


class TokenTree:
    """Where a text's pre-tokens end, and the sums of their token counts; `sums[1]` is the whole."""

    def __init__(self, ends: np.ndarray, sums: np.ndarray):
        self.ends, self.sums, self.leaves = ends, sums, len(sums) // 2

    @classmethod
    def of(cls, words: list[str], counts: np.ndarray) -> TokenTree:
        """The tree of a text's pre-tokens and their token counts."""
        leaves = 1 << max(0, len(words) - 1).bit_length()
        tree = cls(np.cumsum([len(w) for w in words], dtype=np.int32), np.zeros(2 * leaves, np.int32))
        tree.sums[leaves:leaves + len(words)] = counts
        tree._renew(0, leaves - 1)
        return tree

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _renew(self, first: int, last: int) -> None:
        """Bring the sums above some leaves up to date."""
        low, high = self.leaves + first, self.leaves + last
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2].reshape(-1, 2).sum(axis=1)

    def _put(self, first: int, last: int, count: int) -> None:
        """Let leaves first to last hold `count` tokens together."""
        self.sums[self.leaves + first:self.leaves + last + 1] = 0
        self.sums[self.leaves + first] = count
        self._renew(first, last)

    def apply(self, text: str, edits: list[Edit], encoder: WordEncoder) -> None:
        """Count the tokens that `text` has after `edits`, which are in order and do not overlap.

        How a pre-token is split depends on itself and the two characters behind it. So splitting starts at
        the first one that can see the edit, and ends at the first old end behind it where a new one falls.
        """
        done = 0
        while done < len(edits):
            first = int(np.searchsorted(self.ends, edits[done].start - 1))
            first = max(0, min(first, len(self.ends) - 1))
            begin = int(self.ends[first - 1]) if first else 0
            near, last, found = _NEAR, done, None
            while found is None:
                upto = min(len(text), edits[last].end + near)
                while last + 1 < len(edits) and edits[last + 1].start <= upto + 1:
                    last += 1
                    upto = min(len(text), edits[last].end + near)
                found = self._resplit(text, begin, upto, edits[done:last + 1])
                near *= 4
            words, old_end = found
            behind = int(np.searchsorted(self.ends, old_end))
            self._put(first, max(first, min(behind, len(self.ends) - 1)), int(encoder.count(words).sum()))
            done = last + 1

    def _resplit(self, text: str, begin: int, upto: int, edits: list[Edit]) -> tuple[list[str], int] | None:
        """The new pre-tokens from `begin` on and the old end they reach; None if `upto` is too near."""
        parts, at = [], begin
        for edit in edits:
            parts += [text[at:edit.start], edit.text]
            at = edit.end
        piece = "".join([*parts, text[at:upto]])
        words = split_pretokens(piece)
        if upto == len(text):
            return words, upto
        end = 0
        for n, word in enumerate(words, 1):
            end += len(word)
            old = end + upto - len(piece)
            if end > len(piece) - 2:
                return None
            if old >= at and self.ends[np.searchsorted(self.ends, old)] == old:
                return words[:n], old
        return None


def add_token_trees(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `word_ends` and `token_sums`, the state that later edits start from; see `count_after_edits`."""
    path = ranks_path or default_ranks_path()

    def trees(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        for chunk in in_chunks(texts_of(batch)):
            words = [split_pretokens(t) for t in chunk]
            counts = np.split(word_encoder(path).count([w for text in words for w in text]),
                              np.cumsum([len(text) for text in words])[:-1])
            found += map(TokenTree.of, words, counts)
        return [lists_of(np.concatenate(x), np.array([len(y) for y in x]))
                for x in ([t.ends for t in found], [t.sums for t in found])]

    return add_columns(docs, "word_ends array<int>, token_sums array<int>", trees)


def count_after_edits(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `n_tokens` and `n_tokens_edited`: the token count before and after the edits of each document.

    `docs` has the columns of `add_token_trees` and `edits`, an array of (start, end, text) with positions in
    the stored text, in any order but without overlaps. Null edits change nothing; a null text is empty.
    """
    path = ranks_path or default_ranks_path()

    def counts(batch: pa.RecordBatch) -> list[pa.Array]:
        before, after = [], []
        states = [batch.column(c) for c in ("word_ends", "token_sums", "edits")]
        roots = states[1].values.to_numpy()[states[1].offsets.to_numpy()[:-1] + 1].tolist()
        for i, (root, edits) in enumerate(zip(roots, states[2].to_pylist())):
            before.append(root)
            if edits:
                tree = TokenTree(*(np.array(c[i].values, np.int32) for c in states[:2]))
                text = batch.column("text")[i].as_py() or ""
                edits = sorted(Edit(e["start"], e["end"], e["text"] or "") for e in edits)
                tree.apply(text, edits, word_encoder(path))
                root = tree.total
            after.append(root)
        return [pa.array(before, pa.int64()), pa.array(after, pa.int64())]

    return add_columns(docs, "n_tokens bigint, n_tokens_edited bigint", counts)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Add `edits` that put a mark in place of every email address, phone, card number and IP address."""
    marks = list(PERSONAL_DATA)
    pattern = re.compile("|".join(f"({p})" for p in PERSONAL_DATA.values()))
    needed = re.compile(r"[@\d]")  # every match has one of these, most texts have none

    def edits(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [[{"start": m.start(), "end": m.end(), "text": marks[m.lastindex - 1]} for m in pattern.finditer(t)]
                 if needed.search(t) else [] for t in texts_of(batch)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
        return [pa.array(found, kind)]

    return add_columns(docs, "edits array<struct<start:int,end:int,text:string>>", edits)
