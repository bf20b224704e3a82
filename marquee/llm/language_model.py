"""How likely a text is: a log-bilinear model of word classes, and exact counts of every word of the corpus.

Frequent words are classes of their own, all others share classes by their endings. From the classes of the last
two words a log-bilinear model tells how likely each class is next. Its vectors are learnt in numpy by telling
the words of all training texts from noise: every task trains on its own texts, and the results are averaged.
For scoring, matrix products over all contexts make the model's values sum to one exactly. Within a shared class
a word's probability follows from its count. Words that the training texts lack are one outcome together; it is as
likely as a word that they have once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

OWN_CLASS = 448     # words with a class of their own, at most
ENDINGS = 64        # classes of all other words
CLASSES = OWN_CLASS + ENDINGS
START = CLASSES     # stands before the first word
KNOWN = 200_000     # words whose counts every worker has, at most; all other counts are joined
PARTIAL = 500_000   # words that a task counts before it hands the counts on
DIMENSIONS = 16
NOISE = 32          # noise words of a batch
BATCH = 1024
RATE = 0.1
END = b""           # the token after the last word


def words_of(text: bytes | None) -> list[bytes]:
    """The tokens of a text: A-Z lower-cased, cut at ASCII white space, and one end."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def ending_class(word: bytes) -> int:
    return OWN_CLASS + zlib.crc32(word[-2:]) % ENDINGS


class Vectors:
    """Vectors of the last and the second last class, and vectors and biases of the next one.

    Each step is divided by the size of all earlier ones, value by value (Adagrad), so that frequent classes
    settle and rare ones still learn.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.moved = [np.full_like(t, 1e-6) for t in tables]

    @classmethod
    def fresh(cls, shares: np.ndarray, seed: int = 3) -> Vectors:
        """Small random vectors; without training the model gives each class its share."""
        random = np.random.default_rng(seed)
        vectors = [random.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for n in (CLASSES + 1, CLASSES + 1, CLASSES)]
        return cls([*vectors, np.log(shares).astype(np.float32)])

    def learn(self, second: np.ndarray, last: np.ndarray, word: np.ndarray, noise: np.ndarray,
              expected: np.ndarray) -> None:
        """A step of noise-contrastive estimation: tell each word after its context from the noise words.

        `expected` is the logarithm of how often each class comes up among the noise words.
        """
        before_last, before_second, target, bias = self.tables
        context = before_last[last] + before_second[second]
        words, noises = target[word], target[noise]
        true = np.einsum("ij,ij->i", context, words) + (bias - expected)[word]
        false = context @ noises.T + (bias - expected)[noise]
        true, false = 1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))  # how far each value should rise
        back = true[:, None] * words + false @ noises
        target_step = sum_rows(true[:, None] * context, word, CLASSES)
        np.add.at(target_step, noise, false.T @ context)
        bias_step = np.bincount(word, true, CLASSES) + np.bincount(noise, false.sum(0), CLASSES)
        steps = [sum_rows(back, last, CLASSES + 1), sum_rows(back, second, CLASSES + 1), target_step,
                 bias_step.astype(np.float32)]
        for table, moved, step in zip(self.tables, self.moved, steps):
            moved += step * step
            table += RATE * step / np.sqrt(moved)


def sum_rows(rows: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys.astype(np.int32), prepend=-1))
    sums = np.zeros((size, rows.shape[1]), np.float32)
    sums[keys[starts]] = np.add.reduceat(rows[order], starts)
    return sums


class Lexicon:
    """The frequent words, most frequent first, with their counts; small enough for every worker."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        self.words, self.counts = words, counts
        self.number = dict(zip(words, range(len(words))))
        own = min(OWN_CLASS, len(words))
        self.classes = np.array([*range(own), *map(ending_class, words[own:])], np.int64)

    def __reduce__(self) -> tuple:
        return Lexicon, (self.words, self.counts)

    def look_up(self, texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of some texts, where each text starts, and each token's number (-1: not here) and class."""
        split = [words_of(t) for t in texts]
        words = list(chain.from_iterable(split))
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        classes = self.classes[numbers] if len(self.classes) else np.zeros(len(words), np.int64)
        others = np.flatnonzero(numbers < 0)
        classes[others] = [ending_class(words[i]) for i in others.tolist()]
        return words, np.cumsum(lengths) - lengths, numbers, classes


def contexts(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last and the second last class before each token; START before the first one of each text."""
    last, second = np.roll(classes, 1), np.roll(classes, 2)
    last[starts] = second[starts] = START
    second[starts[starts + 1 < len(classes)] + 1] = START
    return last, second


@dataclass
class LanguageModel:
    """What scoring needs: exact counts of all words (`word`, `n`), and the model over classes."""

    counts: DataFrame
    lexicon: Lexicon
    n_tokens: int
    n_words: int
    class_tokens: np.ndarray  # tokens of each class
    class_once: np.ndarray    # words of each class that the training texts have once
    vectors: Vectors


class ClassScores:
    """The base-10 logarithms of all probabilities over classes, normalised by matrix products over all contexts."""

    def __init__(self, model: LanguageModel):
        before_last, before_second, target, self.bias = (t.astype(np.float64) for t in model.vectors.tables)
        self.by_last, self.by_second = before_last @ target.T, before_second @ target.T
        shared = np.arange(CLASSES) >= OWN_CLASS
        # in a shared class, a new word is as likely as all words together that it has once
        self.within = np.where(shared, model.class_tokens + model.class_once + 1, 1)
        new = np.where(shared, (model.class_once + 1) / self.within, 0)
        self.total, self.new = np.zeros((2, CLASSES + 1, CLASSES + 1))
        for last in range(CLASSES + 1):
            values = self.by_last[last] + self.by_second + self.bias
            most = values.max(axis=1)
            likely = np.exp(values - most[:, None])
            self.total[last] = np.log(likely.sum(axis=1)) + most
            self.new[last] = np.log10(likely @ new / likely.sum(axis=1))

    def score(self, word: np.ndarray, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How likely each class is after the two before it."""
        return (self.by_last[last, word] + self.by_second[second, word] + self.bias[word] - self.total[last, second]) / np.log(10)


def count_words(docs: DataFrame) -> DataFrame:
    """`word` (binary, empty for the end) and `n`: how often all texts have it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
                if len(counts) > PARTIAL:
                    yield counted()
                    counts.clear()
        yield counted()

    partial = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _train(docs: DataFrame, lexicon: Lexicon, shares: np.ndarray) -> Vectors:
    """Every task learns from all of its texts; the tasks' vectors are averaged by their number of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    names, kinds = ["table", "tokens", "sums"], [pa.int32(), pa.int64(), pa.binary()]

    def rows(tables: dict[int, np.ndarray], tokens: int) -> pa.RecordBatch:
        found = [list(tables), [tokens] * len(tables), [t.tobytes() for t in tables.values()]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], names)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, vectors, tokens = np.random.default_rng(TaskContext.get().partitionId()), Vectors.fresh(shares), 0
        upto, expected = np.cumsum(shares), np.log(NOISE * shares).astype(np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                _, starts, _, word = shared.value.look_up(batch.slice(at, 200).column("text").to_pylist())
                last, second = contexts(word, starts)
                word, last, second = (a.astype(np.uint16) for a in (word, last, second))
                for i in range(0, len(word), BATCH):
                    noise = np.searchsorted(upto, random.random(NOISE)).clip(max=CLASSES - 1)
                    vectors.learn(second[i:i + BATCH], last[i:i + BATCH], word[i:i + BATCH], noise, expected)
                tokens += len(word)
        if tokens:
            yield rows({i: t.astype(np.float64) * tokens for i, t in enumerate(vectors.tables)}, tokens)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        tokens: Counter[int] = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                table = row["table"]
                sums[table] = sums.get(table, 0) + np.frombuffer(row["sums"])
                tokens[table] += row["tokens"]
        for table, values in sums.items():
            yield rows({table: values}, tokens[table])

    schema = "table int, tokens bigint, sums binary"
    learnt = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(learn, schema)
    vectors = Vectors.fresh(shares)
    for table, tokens, values in learnt.repartition("table").mapInArrow(add_up, schema).collect():
        shape = vectors.tables[table].shape
        vectors.tables[table] = (np.frombuffer(values) / tokens).astype(np.float32).reshape(shape)
    return vectors


def learn_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words of the whole `text`s and train the vectors on them; null counts as empty.

    The driver gets at most KNOWN words with their counts, and sums for each class. An empty table gives a
    model for which every word is new.
    """
    run = new_run_dir(docs.sparkSession, "language-model")
    counts = write_version(count_words(docs), run, "counts")
    # words by the number of bits of their count: the frequent ones are those from some number of bits on
    bits = F.length(F.bin("n"))
    sizes, least, total = dict(counts.groupBy(bits).count().collect()), 65, 0
    while least > 1 and total + sizes.get(least - 1, 0) <= KNOWN:
        least, total = least - 1, total + sizes.get(least - 1, 0)
    frequent = sorted(((-n, bytes(word)) for word, n in counts.where(bits >= least).collect()))
    lexicon = Lexicon([w for _, w in frequent], np.array([-n for n, _ in frequent], np.int64))

    ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    n_tokens, n_words, tokens, once = 0, 0, np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for at, n, words, single in counts.groupBy(ending).agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).collect():
        n_tokens, n_words = n_tokens + n, n_words + words
        tokens[OWN_CLASS + at], once[OWN_CLASS + at] = n, single
    for i, (word, n) in enumerate(zip(lexicon.words[:OWN_CLASS], lexicon.counts.tolist())):
        tokens[i] = n
        tokens[ending_class(word)] -= n
        once[ending_class(word)] -= n == 1
    vectors = _train(docs, lexicon, (tokens + 1) / (n_tokens + CLASSES))
    return LanguageModel(counts, lexicon, n_tokens, n_words, tokens, once, vectors)


_SCORES = ("n_tokens bigint, n_known bigint, base_score double, score double, "
           "rare array<struct<word: binary, n: bigint, known: double, new: double>>")


def _score_texts(texts: list[bytes | None], lexicon: Lexicon, scores: ClassScores) -> list[pa.Array]:
    """Each text's sums over its frequent words, and its other words with their scores for being known or new."""
    words, starts, numbers, word = lexicon.look_up(texts)
    last, second = contexts(word, starts)
    score = scores.score(word, last, second) - np.log10(scores.within[word])
    seen = numbers >= 0
    count = np.where(seen, lexicon.counts[numbers] if len(lexicon.counts) else 1, 1)
    score += np.where(word >= OWN_CLASS, np.log10(count), 0)
    sums = [np.add.reduceat(v, starts) for v in (seen.astype(np.int64), np.where(seen, np.log10(count + 1), 0),
                                                 np.where(seen, score, 0))]
    others = np.flatnonzero(~seen)
    new = scores.new[last[others], second[others]]
    text = np.searchsorted(starts, others, side="right") - 1
    found: dict[tuple[int, bytes], list] = {}
    for i, at, if_known, if_new in zip(text.tolist(), others.tolist(), score[others].tolist(), new.tolist()):
        row = found.setdefault((i, words[at]), [0, 0.0, 0.0])
        row[0] += 1
        row[1] += if_known
        row[2] += if_new
    values = [[w for _, w in found], *([r[k] for r in found.values()] for k in range(3))]
    kinds = [pa.binary(), pa.int64(), pa.float64(), pa.float64()]
    rare = pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["word", "n", "known", "new"])
    per_text = np.bincount(np.array([i for i, _ in found], np.int64), minlength=len(texts))
    offsets = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
    lengths = np.diff(np.append(starts, len(words)))
    return [*map(pa.array, (lengths, *sums)), pa.ListArray.from_arrays(pa.array(offsets), rare)]


def add_text_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole `text`; returns the other columns and `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the base-10 logarithm of the probability that the model gives the text with its end, `base_score`
    that of independent words by their counts plus one. Both share the probability of one among all known words
    and a single outcome for new ones. `n_known` tokens stand in the training texts. Null and empty texts consist
    of their end alone. Columns that are called like a new one are replaced. Counts of rare words are joined,
    so no task needs the whole vocabulary; rows may repeat and need no id.
    """
    run = new_run_dir(docs.sparkSession, "text-scores")
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon, ClassScores(model)))
    new = ("n_tokens", "n_known", "base_score", "score")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*new, "text")]
    packed = docs.select(F.struct(F.lit(True).alias("_"), *others).alias("others"), F.col("text").cast("binary").alias("text"))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return _score_texts(batch.column("text").to_pylist(), *shared.value)

    scored = add_columns(packed, _SCORES, score).drop("text").withColumn("row", F.monotonically_increasing_id())
    scored = write_version(scored, run, "frequent")
    rare = scored.select("row", F.inline("rare")).join(model.counts.withColumnRenamed("n", "c"), "word", "left")

    def total(column: Column, name: str) -> Column:
        return F.sum(column).alias(name)

    c = F.coalesce("c", F.lit(0))
    sums = rare.groupBy("row").agg(
        total(F.when(c > 0, F.col("n")), "more_known"), total(F.col("n") * F.log10(c + 1), "more_base"),
        total(F.when(c > 0, F.col("known") + F.col("n") * F.log10("c")).otherwise(F.col("new")), "more_score"))
    whole = {a: F.col(a) + F.coalesce(b, F.lit(0)) for a, b in
             (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more_score"))}
    whole["base_score"] -= F.col("n_tokens") * F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    kept = [F.col("others")[c].alias(c) for c in docs.columns if c not in (*new, "text")]
    return scored.join(sums, "row", "left").select(*kept, "n_tokens", *(v.alias(k) for k, v in whole.items()))
