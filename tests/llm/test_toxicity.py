"""Toxicity scores: accuracy on texts kept from the fit, and odd rows."""

import random

from pyspark.sql import types as T

from routewise.llm.toxicity import fit_toxicity, score_toxicity

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("toxic", T.StringType())])
# Harmless stand-ins for insults, made up for this test.
MARKED = ["zorkhead", "blimpfish", "grumblewit"]


def corpus(seed, n):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randint(5, 200)), rng.random() < 0.2
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(MARKED).capitalize() + rng.choice(["s", "", "!"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_are_told_apart(spark):
    rows = corpus(3, 1500)
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 1000] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    kept = [(scores[i].predicted, x) for i, _, x in rows if i >= 1000]
    assert sum(p == x for p, x in kept) >= 0.98 * len(kept)
    assert all(0 <= r.score <= 1 for r in scores.values())


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a", "x"), (2, "é" * 50_000, None)], DOCS)
    none = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), none).count() == 0
