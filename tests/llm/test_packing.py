"""Packing against the tokenizer library and plain packing bounds."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import types as T

from routewise.llm import packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Texts made up for this test, with odd white space, letters and control strings.
ODD_TEXTS = [None, "", "   ", "Hello, World's 42 cats", "a\x1cb\x1d c", "x\x85y\xa0z w", "ΟΔΟΣ ΟΔΟΣ.", "İstanbul Ǆ ǅ ß",
             "<|endoftext|> in<|startoftext|>side", "é café 日本語 1٣", "\x00\x01ab\x7f", "it'S DON'T 'll''ve", "﻿start",
             "ab " * 3000]


def test_word_ids_are_the_library_s(model_path):
    with open(model_path, "rb") as file:
        encoder = packing.word_encoder(file.read())
    assert encoder.plain
    library = tokenizers.Tokenizer.from_file(model_path)
    rng = random.Random(3)
    letters = "abcXYZ   \n\t.,'s|<>éÜñ0123²½ª\xad\xa0\x85\x1f"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(500)]
    for text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text)


def check_places(rows, capacity):
    """rows: (sequence, offset, length).  Sequences are gapless and not overfull."""
    by_sequence = defaultdict(list)
    for sequence, offset, length in rows:
        by_sequence[sequence].append((offset, length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("seed", range(12))
def test_plan_places_every_piece(seed):
    rng = random.Random(seed)
    capacity = 60
    counts = {rng.randint(1, capacity): rng.choice([1, 2, 5, 40, 301]) for _ in range(rng.randint(1, 50))}
    rows, ranks = [], defaultdict(set)
    for length, first, end, sequence, offset, each in packing.plan_sequences(counts, capacity):
        for rank in range(first, end):
            assert rank not in ranks[length]
            ranks[length].add(rank)
            rows.append((sequence + (rank - first) // each, offset + (rank - first) % each * length, length))
    assert {n: len(r) for n, r in ranks.items()} == counts
    used = check_places(rows, capacity)
    total = sum(n * c for n, c in counts.items())
    large = sorted(n for n, c in counts.items() if 3 * n > capacity for _ in range(c))
    matched = 0                              # sequences of the best matching of the large pieces
    while large:
        longest = large.pop()
        if large and large[0] + longest <= capacity:
            large.pop(0)
        matched += 1
    assert used <= 1.22 * max(-(-total // capacity), matched) + 1


def test_documents_round_trip(spark, model_path):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("length", T.StringType()), T.StructField("part", T.LongType())])
    rows = [(i % 12, t, "clash", 7) for i, t in enumerate(ODD_TEXTS * 3)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    out = packing.pack_documents(spark.createDataFrame(rows, schema).repartition(3), model_path, capacity=64).collect()
    library = tokenizers.Tokenizer.from_file(model_path)
    pieces = defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
    assert len(pieces) == len(rows)
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64)))
        for r in own:
            part = ids[r.start:r.start + r.length]
            assert r.start == 64 * r.piece and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert sum(r.length for r in own) == len(ids)
    check_places([(r.sequence_id, r.offset, r.length) for r in out], 64)


def test_empty_table(spark, model_path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), model_path).count() == 0
