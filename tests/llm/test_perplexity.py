"""The language model sums to one, and tells usual from unusual texts."""

import random

import numpy as np
import pytest
from pyspark.sql import types as T

from routewise.llm import perplexity
from routewise.llm.perplexity import Shard, count_grams, kneser_ney, rate_texts

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("kept", T.StringType())])


def corpus(n, seed=1):
    rng = random.Random(seed)
    parts = {"xa": ["ka", "lo", "mi", "tu", "ra"], "xb": ["schrö", "pfen", "gu", "elch"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 120)))
    return [(i, text(lang), lang, "clash") for i in range(n) for lang in [rng.choice(["xa", "xb"])]]


def test_probabilities_of_all_bytes_sum_to_one(spark):
    texts = spark.createDataFrame([(i, t) for i, t, *_ in corpus(60)], "id long, text string")
    shard = Shard(kneser_ney(count_grams(texts)).toArrow())
    for context in (b"o mi", b" kal", b"\0\0\0k", b"zzzz", b"zzz ", b"\0\0\0\0", "hrö".encode()):
        keys = (int.from_bytes(context[-4:], "big") << 8) + np.arange(256)
        assert abs(np.exp(shard.log_probabilities(keys)).sum() - 1) < 1e-5, context


@pytest.mark.parametrize("shard_rows", [8_000_000, 400])
def test_unusual_texts_are_told_apart(spark, monkeypatch, shard_rows):
    rows = corpus(500)
    rows += [(1000 + i, t.upper() if i % 2 else " | ".join(t.split()) + "$$$", lang, None) for i, t, lang, _ in corpus(60, 2)]
    rows += [(2000, None, "xa", None), (2001, "", None, None), (2002, rows[0][1], None, None), (2003, "ka lo " * 30_000, "new", "")]
    docs = spark.createDataFrame(rows, DOCS)
    trusted = spark.createDataFrame([(i,) for i in range(350)] + [(None,), (77_777,)], "doc_id long")
    whole = {r.doc_id: r for r in rate_texts(docs, trusted).collect()}
    monkeypatch.setattr(perplexity, "SHARD_ROWS", shard_rows)
    out = {r.doc_id: r for r in rate_texts(docs, trusted).collect()}
    assert len(out) == len(rows)
    assert sum(out[i].kept for i in range(350, 500)) >= 144
    assert not any(out[i].kept for i in out if 1000 <= i < 2002)
    assert out[2000].perplexity is None and out[2002].kept
    assert all(a.perplexity is None or abs(a.perplexity - whole[i].perplexity) < 1e-6 for i, a in out.items())


def test_no_trusted_or_no_text(spark):
    docs, none = spark.createDataFrame(corpus(5), DOCS), spark.createDataFrame([], "doc_id long")
    assert not any(r.kept for r in rate_texts(docs, none).collect())
    assert rate_texts(docs.limit(0), none).count() == 0
