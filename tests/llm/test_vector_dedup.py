"""Vector links against all pairs, and components against union-find."""

import random

import numpy as np
import pytest
from pyspark.sql import types as T

from routewise.llm import vector_dedup
from routewise.llm.components import connected

ROWS = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                     T.StructField("id", T.StringType())])


def components_of(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(200, 500), rng.randint(200, 500)) for _ in range(220)]
    links += [(7, 7), (900, 600), (600, 900)] + [(1000, i) for i in range(1001, 1300)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(links, "x long, y long")).collect()}
    want = components_of({i for pair in links for i in pair}, links)
    assert got == {i: c for i, c in want.items() if i != 7}
    assert connected(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_links_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 32))
    x = np.concatenate([base + rng.normal(size=base.shape) * 0.1 for _ in range(4)] + [rng.normal(size=(200, 32))]
                       + [base[:1] + rng.normal(size=(90, 32)) * s for s in (0.02, 0.2)] + [base[1:2].repeat(60, 0)]).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    rows += [(5000 + i, v, None) for i, v in enumerate(bad)] + [rows[3], (None, rows[3][1], None)]
    out = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, ROWS)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = components_of(range(len(x)), zip(*np.nonzero(near)))
    assert set(out) == {r[0] for r in rows if r[0] is not None}
    assert sum(out[i].n_links for i in range(len(x))) >= 0.98 * near.sum()
    assert all(out[i].n_links <= near[i].sum() for i in range(len(x)))
    assert sum(out[i].component_id == c for i, c in want.items()) >= 0.98 * len(x)
    assert all(out[i].kept == (out[i].component_id == i) for i in out)
    assert all((out[i].n_links, out[i].component_id) == (0, i) for i in out if i >= 5000)


def dense_topic(n, pairs, seed=5, width=64):
    """Vectors with a mutual cosine of about 0.8; the last ones have 0.955 with one of the first."""
    rng = np.random.default_rng(seed)

    def aside(count):
        x = rng.normal(size=(count, width)) * (np.arange(width) > 0)
        return x / np.linalg.norm(x, axis=1, keepdims=True)
    x, turn = aside(n), aside(pairs)
    near = x[:pairs]
    turn -= (turn * near).sum(1, keepdims=True) * near
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    share = (0.955 - 0.8) / 0.2
    x = np.concatenate([x, share * near + np.sqrt(1 - share**2) * turn])
    return np.sqrt(0.8) * np.eye(width)[0] + np.sqrt(0.2) * x


def test_dense_topic_keeps_its_links(spark):
    """Single pairs in a crowded topic are found, also next to 600 equal vectors."""
    x = np.concatenate([dense_topic(6000, 200), dense_topic(6000, 200)[:1].repeat(600, 0)])
    out = {r.vec_id: r for r in vector_dedup.link_vectors(
        spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], ROWS)).collect()}
    assert sum(out[6000 + i].component_id == i for i in range(200)) >= 198
    assert out[0].n_links == out[6500].n_links == 601 and out[6000].n_links == 601
    assert sum(not r.kept for r in out.values()) <= 800 + 5


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], ROWS)).count() == 0
