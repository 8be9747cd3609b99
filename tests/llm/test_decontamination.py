"""Containment search against a plain comparison of shingle sets."""

import random

from pyspark.sql import types as T

from routewise.llm import decontamination
from routewise.llm.decontamination import find_items

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("item_id", T.StringType())])
ITEMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])


def shingles(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


def brute(docs, items, least):
    out = []
    for i, text, _ in docs:
        for item, query in items:
            k = min(5, len((query or "").split()))
            want = shingles(query, k) if k else set()
            shared = len(want & shingles(text, k)) if k else 0
            if want and shared >= least * len(want) - 1e-9:
                out.append((i, item, shared, len(want)))
    return sorted(out, key=str)


def test_matches_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 4, 5, 6, 9, 20, 45])))) for i in range(60)]
    items += [(900, None), (901, ""), (902, " \n"), (3, items[3][1])]
    docs = []
    for i in range(250):
        text = rng.choices(words, k=rng.choice([0, 1, 3, 50, 400]))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(items)[1]
            passage = (passage or "").upper().split()
            for _ in range(rng.randint(0, 2)):
                if passage:
                    passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = passage
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(text), "clash"))
    docs += [(None, docs[0][1], None), (7, docs[0][1], None), (400, None, None), (401, "", None)]
    want = brute(docs, items, 0.8)
    assert len(want) > 60
    for limit in (16_000_000, 1_500):                    # in one block, and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", limit)
        found = find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
        rows = sorted([(r[0], r[1], r.n_shared, r.n_item) for r in found.collect()], key=str)
        assert rows == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", "")], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs, items).count() == 1
