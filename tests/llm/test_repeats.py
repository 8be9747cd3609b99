"""Removed passages against a table of all runs."""

import random

import numpy as np
import pytest
from pyspark.sql import types as T

from routewise.llm import repeats

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("n_bytes", T.StringType()), T.StructField("start", T.LongType())])


def brute(texts, length):
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p:p + length], i)
    out = {}
    for i, text in texts.items():
        covered = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if first[text[p:p + length]] < i:
                covered[p:p + length] = b"\1" * length
        spans = sum(c and not b for b, c in zip(b"\0" + covered, covered))
        out[i] = (len(text), sum(covered), spans, bytes(t for t, c in zip(text, covered) if not c))
    return out


@pytest.mark.parametrize("part_bytes", [4_000_000, 3_000])
def test_removed_bytes_are_those_of_all_runs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(repeats, "PARTITION_BYTES", part_bytes)
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcdé \n", k=rng.choice([30, 49, 50, 51, 80, 300]))) for _ in range(25)]
    texts = []
    for _ in range(160):
        parts = [rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ü", k=rng.randint(0, 90)))
                 for _ in range(rng.randint(0, 7))]
        texts.append("".join(parts))
    texts += [texts[3], texts[3], "a" * 400, "a" * 51, "a" * 50, "a" * 49, None, "", "ab" * 300]
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, t, "clash", 1) for i, t in zip(ids, texts)]
    out = repeats.remove_repeats(spark.createDataFrame([*rows, (None, texts[3], "", 0)], DOCS)).collect()
    assert len(out) == len(rows) + 1
    want = brute({i: (t or "").encode() for i, t, *_ in rows}, 50)
    for r in out:
        if r.doc_id is None:
            assert bytes(r.kept) == texts[3].encode()
        else:
            assert (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) == want[r.doc_id]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("text", [b"-" * 100_000, b"- " * 50_000, b"0" * 70_000 + b" " * 30_000])
def test_uniform_text_does_not_grow(text):
    _, _, _, runs = repeats.fragments(np.array([0, len(text)]), np.frombuffer(text, np.uint8), 50)
    assert runs.sum() == len(text) - 49 and (runs + 49).sum() < 1.1 * len(text)


def test_common_passage_is_shared_out(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PARTITION_BYTES", 20_000)
    rng = random.Random(4)
    common = "".join(rng.choices("abcdefgh ", k=70))
    texts = {i: "".join(rng.choices("abcdefgh ", k=200)) + common + "".join(rng.choices("abcdefgh ", k=rng.randint(0, 60)))
             for i in rng.sample(range(100_000), 3000)}
    texts[100_001] = "=" * 30_000
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in texts.items()], DOCS)
    named = docs.selectExpr("doc_id as id", "text")
    parts = sum(map(len, texts.values())) // 20_000 + 1
    dealt, shared = repeats._deal(named, parts, 50)
    assert shared
    dealt = dealt.select("part", "runs", "n").collect()
    runs = np.zeros(parts)
    for r in dealt:
        runs[r.part] += repeats._unpack(bytes(r.runs), r.n, "<u2").sum(dtype=np.int64)
    assert runs.max() < 4 * runs.mean()
    want = brute({i: t.encode() for i, t in texts.items()}, 50)
    for r in repeats.remove_repeats(docs).collect():
        assert (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) == want[r.doc_id]
