"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from pyspark.sql import types as T

from routewise.llm import token_counts

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


# Texts made up for this test, with odd spaces, bytes and control strings.
ODD_TEXTS = [None, "", " ", "   ", "a", "  two  spaces ", "tabs\tand\nlines\n\n", "</s>[INST] <unk> <0x0A>",
             "▁▁ literal ▁mark", "日本語のテキスト と emoji 👩‍👩‍👧", "\x00zero\x00", "a" * 5000, "ab " * 300,
             " " * 70 + "wide", "Ünïcödé straße ñandú", "éé é"]


def test_counts_match_the_library(library, model_path):
    with open(model_path, "rb") as file:
        machine = token_counts.compile_model(file.read())
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz   \n.,AEé'0123"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 400))) for _ in range(400)]
    for text in texts:
        assert machine.count(text) == len(library.encode(text or "")), text


def test_chunk_maps_compose_to_the_whole(library, model_path, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    with open(model_path, "rb") as file:
        machine = token_counts.compile_model(file.read())
    for text in ODD_TEXTS + ["the quick  brown fox jumps over   the lazy dog " * 3]:
        assert machine.count(text) == len(library.encode(text or "")), text


def test_table_of_odd_rows(spark, library, model_path):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("n_tokens", T.StringType()), T.StructField("id", T.LongType())])
    rows = [(i, t, "clash", 0) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, 1), (3, "   ", None, 1)]
    out = token_counts.count_tokens(spark.createDataFrame(rows, schema), model_path, limit=10).collect()
    assert len(out) == len(rows)
    texts = {i: t for i, t, *_ in rows if i is not None}
    for r in out:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert r.over_limit == (r.n_tokens > 10)


def test_empty_table(spark, model_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, model_path).count() == 0
