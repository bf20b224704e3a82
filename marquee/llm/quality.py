"""A text quality classifier: averaged embeddings of words, subwords and word pairs, and a softmax.

It is trained by gradient descent.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, lists_of, texts_of

BUCKETS = 1 << 16
TRAINING_ROWS = 3000   # labelled documents used for training, at most
KNOWN_WORDS = 400_000  # words whose scores a worker keeps
BLANKS = 20            # features without weight added to every text, so that a few words decide little
REPEAT = zlib.crc32(b"<word repeated>") % BUCKETS
PAIR = np.uint64(116_049_371)  # tells the first word of a bigram from the second


def word_features(word: str) -> list[int]:
    """Buckets of the word and of its character trigrams, with marks for its start and end."""
    marked = f"<{word}>".encode()
    return [zlib.crc32(marked) % BUCKETS] + [zlib.crc32(marked[i:i + 3]) % BUCKETS for i in range(len(marked) - 2)]


def word_hash(word: str) -> int:
    return zlib.crc32(f"<{word}>".encode())


def pair_features(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all word bigrams of a text, from its words' hashes, and REPEAT for each word that follows itself."""
    first, second = hashes[:-1].astype(np.uint64), hashes[1:].astype(np.uint64)
    pairs = (first * PAIR + second) % np.uint64(BUCKETS)
    return np.concatenate([pairs.astype(np.int32), np.full(np.count_nonzero(first == second), REPEAT, np.int32)])


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: each feature's share in favour of label 1, and the bias."""

    weights: list[float]
    bias: float


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 12,
          rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Learn feature vectors and softmax weights from (features, counts, label) by stochastic descent.

    Without examples the model answers 0.5 for every text.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim))
    output, bias = np.zeros((dim, 2)), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(examples)):
            features, counts, label = examples[i]
            share = counts / (counts.sum() + BLANKS)
            mean = share @ vectors[features]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # scaled by the largest share, so that long texts teach their words as much as short ones
            vectors[features] -= step * np.outer(share / max(share.max(initial=0), 1e-9), back) * 0.1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).tolist(), float(bias[1] - bias[0]))


class _WordScores(dict):
    """Sum of weights, number of features and hash of each word, worked out once."""

    ROW = np.dtype([("value", np.float64), ("features", np.int64), ("hash", np.uint32)])

    def __init__(self, weights: list[float]):
        super().__init__()
        self.weights, self.table = weights, np.array(weights)

    def __missing__(self, word: str) -> tuple[float, int, int]:
        if len(self) > KNOWN_WORDS:
            self.clear()
        features = word_features(word)
        self[word] = found = (sum(map(self.weights.__getitem__, features)), len(features), word_hash(word))
        return found


def add_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1, higher: label 1 likelier) of each whole text; only the text is looked at.

    Null and empty texts get the score of the bias alone.
    """
    known: list[_WordScores] = []

    def score(text: str) -> float:
        words = text.split()
        found = np.fromiter(map(known[0].__getitem__, words), _WordScores.ROW, len(words))
        pairs = pair_features(found["hash"])
        total = found["value"].sum() + known[0].table[pairs].sum()
        logit = model.bias + total / (found["features"].sum() + len(pairs) + BLANKS)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, logit))))

    def scores(batch: pa.RecordBatch) -> list[pa.Array]:
        if not known:
            known.append(_WordScores(model.weights))
        return [pa.array([score(t) for t in texts_of(batch)], pa.float64())]

    return add_columns(docs, "score double", scores)


def held_out(doc_id: Column) -> Column:
    """A third of all documents by id, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most `rows` documents with a 0 or 1 in `labels.quality`, outside the held-out third.

    The rows are those with the smallest hash of doc_id, so the choice does not follow the table's order.
    Labels without an id or of another value are not used.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        split = [t.split() for t in texts_of(batch)]
        found = [np.unique(np.concatenate([np.array([f for w in words for f in word_features(w)], np.int32),
                                           pair_features(np.array([word_hash(w) for w in words], np.uint32))]),
                           return_counts=True) for words in split]
        lengths = np.array([len(f) for f, _ in found])
        return [lists_of(np.concatenate([f[k] for f in found]).astype(np.int32), lengths) for k in (0, 1)]

    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows_found = add_columns(taught, "features array<int>, counts array<int>", features).drop("text").toArrow()
    order = rows_found.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    lists = [order[c].combine_chunks() for c in ("features", "counts")]
    return train([(lists[0][i].values.to_numpy(), lists[1][i].values.to_numpy(), label)
                  for i, label in enumerate(order["quality"].to_pylist())])


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents among `docs` and add `score` and `predicted` (1 from 0.5 on) to all."""
    scored = add_scores(docs, learn_quality(docs, labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
