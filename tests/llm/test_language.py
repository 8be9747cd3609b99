"""Word languages against sums over all labellings, and accuracy on switching texts."""

import itertools
import random

import numpy as np
from pyspark.sql import types as T

from routewise.llm import language
from routewise.llm.language import UNKNOWN, WordLabeller, fit_language_model, label_languages

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("score", T.StringType())])


def test_probabilities_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language, "BLOCK_WORDS", 2)
    rng = np.random.default_rng(0)
    lengths = [0, 1, 2, 3, 7, 0, 5, 6]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores, moves = rng.random((bounds[-1], 3)) + 0.01, rng.normal(size=(3, 3))
    got = WordLabeller(["a", "b", "c"], None, moves).probabilities(scores, bounds)
    for start, n in zip(bounds, lengths):
        want = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=n):
            weight = np.prod([scores[start + t, k] for t, k in enumerate(labels)])
            weight *= np.exp(sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            want[range(n), labels] += weight
        if n:
            np.testing.assert_allclose(got[start:start + n], want / want.sum(1, keepdims=True), atol=1e-9)


def test_unseen_and_switching_texts(spark):
    rng = random.Random(6)
    sounds = {"xa": "ka lo mi tu ra", "xb": "schrö pfen gust elch", "xc": "æno ñu çai oux"}

    def words(lang, n):
        return ["".join(rng.choices(sounds[lang].split(), k=rng.randint(1, 4))) for _ in range(n)]

    rows = [(i, " ".join(words(lang, rng.randint(3, 90))), lang, "clash") for i in range(600) for lang in [rng.choice(list(sounds))]]
    model = fit_language_model(spark.createDataFrame(rows[:400] + [(None, None, "xa", ""), (1, "x", None, "")], DOCS))
    mixed = [(9000, " ".join(words("xa", 30) + words("xb", 12)), None, None), (9001, None, None, None), (9002, "", None, None),
             (9003, "123 ...", None, None), (None, " ".join(words("xb", 3000)), None, None)]
    out = {r.doc_id: r for r in label_languages(spark.createDataFrame(rows[400:] + mixed, DOCS), model).collect()}
    assert sum(out[i].lang_pred == lang for i, _, lang, _ in rows[400:]) >= 198
    assert out[9000].lang_pred == "xa" and out[9000].n_switches == 1 and 0.6 < out[9000].score < 0.8
    assert {out[i].lang_pred for i in (9001, 9002, 9003)} == {UNKNOWN}
    assert out[None].lang_pred == "xb"
    assert label_languages(spark.createDataFrame([], DOCS), model).count() == 0
