"""Text scores against plain counts, and the model's probabilities adding up to one; texts are made up."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language_model as lm
from marquee.llm.queries import text_likelihoods

PHRASES = ["the cat sat on the mat", "a dog ran after the cat", "It rains\x1cand  POURS", "été à la mer", "\t\x0b", "zz"]


@pytest.fixture
def rows():
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(PHRASES, 30)) + f" new{i}" for i in range(120)]
    return list(enumerate([*texts, None, "", " \n", "É É\x85é", texts[0], " ".join(texts) * 20]))


@pytest.mark.parametrize("known", [lm.KNOWN, 5, 0])
def test_base_scores_equal_plain_counts(spark, tmp_path, monkeypatch, rows, known):
    monkeypatch.setattr(lm, "KNOWN", known)
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in rows}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i in words if i not in held for w in words[i])
    size = counts.total() + len(counts) + 1
    found = text_likelihoods(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), counts.total())
        assert r.n_known == sum(w in counts for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in own))
        assert r.score < 0
    if known > 5:  # texts not learnt from are likelier than with independent words
        unseen = [r for r in found if r.held_out and r.n_tokens > 50]
        assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_probabilities_of_the_next_word_add_up_to_one(spark, rows):
    many = " ".join(f"w{i % 700}" for i in range(1100))  # more words than there are classes
    model = lm.learn_language_model(spark.createDataFrame([*rows, (-1, many)], "doc_id bigint, text string"))
    scores, (start, _) = lm.ClassScores(model), (lm.START, None)
    words = [bytes(r.word) for r in model.counts.collect()]
    for context in ([], [b"the"], [b"the", b"cat"], [b"new", b"unheard"]):
        _, starts, _, classes = model.lexicon.look_up([b" ".join(context)])
        last, second = [start, start, *classes[:-1]][-1], [start, start, *classes[:-1]][-2]
        new = 10 ** scores.new[last, second]
        likely = 0.0
        for word in words:
            number = model.lexicon.number[word]
            of = model.lexicon.classes[number]
            within = model.lexicon.counts[number] / scores.within[of] if of >= lm.OWN_CLASS else 1
            likely += 10 ** float(scores.score(of, last, second)) * within
        assert likely + new == pytest.approx(1)


def test_empty_table_and_other_columns(spark, rows):
    docs = spark.createDataFrame([(1, "a b", "kept", "old")], "word int, text string, row string, score string")
    model = lm.learn_language_model(docs.where("false"))
    assert model.n_tokens == 0 and lm.add_text_scores(docs.where("false"), model).count() == 0
    found = lm.add_text_scores(docs, model)
    assert found.columns == ["word", "row", "n_tokens", "n_known", "base_score", "score"]
    assert found.first()[:5] == (1, "kept", 3, 0, 0.0)
    assert found.where(F.col("score") > 0).count() == 0
