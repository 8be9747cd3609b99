"""Phrase mining against a plain version that counts with dictionaries."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from routewise.llm import phrases


def plain_phrases(rows, least, top, covered=80):
    found = {}
    for lang in {r[1] or "und" for r in rows}:
        counts = Counter()
        for text, own in ((r[0] or "", r[1] or "und") for r in rows):
            if own == lang:
                low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
                for piece in re.split("[.,;:!?\n-\r]", low):
                    words = re.findall("[^ \t]+", piece)
                    counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        total = sum(n for p, n in counts.items() if len(p) == 1)
        candidates = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        best = []
        for p, a in candidates.items():
            inside = [n for q, n in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * n >= covered * a for n in inside):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            found[lang, rank] = (p.decode(), -a, left, right, total, -score)
    return found


def mined(df, **options):
    return {(r["lang"], r["rank"]): tuple(r)[2:] for r in phrases.mine_phrases(df, **options).collect()}


@pytest.mark.parametrize("head_items", [phrases.HEAD_ITEMS, 25])
def test_equals_plain_counts(spark, head_items):
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "York", "city", "Éa", "ÉA", "x", "a-b", "o'k", "\x1c", "hard space"] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(words))]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "?!"]
    rows = [("".join(w + rng.choice(joints) for w in rng.choices(words, weights, k=rng.randint(0, 120))), rng.choice(["en", "de", None]))
            for _ in range(200)]
    # Made-up odd rows: no text, no words, copies, and no language but its stand-in.
    rows += [(None, "en"), ("", "de"), (" .. ", None), ("new york new york", "und")] + [("of the city of the city", "en")] * 40
    df = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n long, rank long")
    assert mined(df, least=4, top=60, head_items=head_items) == plain_phrases(rows, 4, 60)


def test_tables_without_phrases(spark):
    schema = "text string, lang string"
    assert mined(spark.createDataFrame([], schema)) == {}
    assert mined(spark.createDataFrame([(None, None), ("one two", "en")], schema)) == {}


def test_dense_tiles_count_like_sparse_ones():
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 400_000) % 3000 for _ in range(2))
    a, b, n, place = phrases.count_pairs(left, right, 3000)
    keys, counts = np.unique(left * 3000 + right, return_counts=True)
    order = np.argsort(a * 3000 + b)
    assert (a * 3000 + b)[order].tolist() == keys.tolist() and n[order].tolist() == counts.tolist()
    assert (a[place] == left).all() and (b[place] == right).all()


def test_scores_do_not_overflow(spark):
    from pyspark.sql import functions as F
    a = F.lit(9_000_000_000_000_000_000)
    assert spark.range(1).select(phrases._score(a, a, a)).first()[0] == 1_000_000


def test_every_block_is_a_row_group_of_its_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "fresh_dir", lambda *_: str(tmp_path / "phrases"))
    rows = [("one two three four five", lang) for lang in ("de", "en", "fr", "it") for _ in range(3)]
    mined(spark.createDataFrame(rows, "text string, lang string").coalesce(1), least=2, top=5)
    for size in (1, 2, 3):
        files = [pq.ParquetFile(f) for f in (tmp_path / "phrases" / f"blocks_{size}").glob("*.parquet")]
        groups = [f.metadata.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
        assert groups == [1] * 4
